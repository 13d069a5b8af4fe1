"""Jobs that predict prices with fitted linear models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.columns import FEATURES, LABEL, LISTING_KEY, MODEL_COLUMNS
from nightrate.functions.cells import identifier
from nightrate.functions.literals import double_array
from nightrate.functions.missing import is_finite
from nightrate.models.filling import FillingModel, fit_imputation_model
from nightrate.models.linear import fit_linear_model, solve, with_linear_prediction
from nightrate.models.moments import moments_by, merge_all_moments
from nightrate.models.per_group import solve_per_group
from nightrate.models.scoring import score
from nightrate.operators.cleaning import passes_rules, parse_columns
from nightrate.operators.evaluation import summarise_errors
from nightrate.operators.lookup import lookup_join
from nightrate.operators.splitting import (
    hash_split,
    filter_test_rows,
    filter_train_rows,
)
from nightrate.plans.inputs import model_rows
from nightrate.session import checkpoint_dataframe
from nightrate.sources.tables import read_table


def _score_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    df = model_rows(spark, data_dir)
    return score(fit_linear_model(filter_train_rows(df)), filter_test_rows(df))


def score_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with the `fit_linear` model. Predictions are unclipped, and null without training data."""
    return _score_test_rows(spark, data_dir).select(*LISTING_KEY, "label", "prediction")


def errors_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prediction errors by host, to show who charges more or less than the model predicts.

    Returns one row per host in `score_test_rows`. A positive `mean_error` means prices are above the prediction.
    """
    scored_df = _score_test_rows(spark, data_dir).withColumn(
        "host_id", identifier(F.col("host_id"))
    )
    return summarise_errors(scored_df, "host_id", "listing_id").withColumnRenamed(
        "n_entities", "n_listings"
    )


def score_feed_by_market(
    spark: SparkSession, data_dir: str, *, penalty: float = 0.5
) -> DataFrame:
    """Score each feed event with its market's ridge model, falling back to the overall model if there is none.

    Returns one row per deduplicated event; `model_scope` identifies the model used. The prediction is null if any
    feature is not finite.
    """
    market_moments = checkpoint_dataframe(
        moments_by(
            filter_train_rows(model_rows(spark, data_dir)), ["market"], MODEL_COLUMNS
        )
    )
    overall_moments = merge_all_moments(market_moments)
    fallback_weights = (
        double_array(solve(overall_moments, penalty))
        if overall_moments
        else F.lit(None)
    )

    events = parse_columns(read_table(spark, data_dir, "listing_feed"), FEATURES)
    events = lookup_join(events, solve_per_group(market_moments, penalty), "market")
    model_scope = F.when(F.isnotnull("weights"), "market").otherwise("overall")
    events = events.withColumns(
        {"model_scope": model_scope, "weights": F.coalesce("weights", fallback_weights)}
    )
    # Duplicate events get the same prediction, so deduplicate last, when only four columns need to be shuffled.
    return (
        with_linear_prediction(events)
        .select("event_id", "listing_id", "model_scope", "prediction")
        .distinct()
    )


def fit_incomplete_listings(
    spark: SparkSession, data_dir: str, *, penalty: float = 0.5
) -> FillingModel:
    """Fit imputation values and a ridge model on training rows with a valid price, excluding finite `bedrooms` <= 0."""
    no_bedroom = (F.col("bedrooms") <= 0) & is_finite(F.col("bedrooms"))
    train_df = filter_train_rows(_load_typed_listings(spark, data_dir)).filter(
        passes_rules([LABEL]) & ~no_bedroom.eqNullSafe(True)
    )
    return fit_imputation_model(train_df, penalty)


def price_incomplete_listings(
    spark: SparkSession,
    data_dir: str,
    *,
    penalty: float = 0.5,
    output_dir: str | None = None
) -> DataFrame:
    """Score all listings, including those that cleaning drops, with the `fit_incomplete_listings` model.

    Returns one row per input row, with its `features` after imputing `n_filled` missing values. If `output_dir` is
    set, the model and its imputation values are saved there for `FillingModel.load`.
    """
    model = fit_incomplete_listings(spark, data_dir, penalty=penalty)
    if output_dir:
        model.save(output_dir)
    label = F.col(LABEL).alias("label")
    features = F.array(*FEATURES).alias("features")
    scored_df = model.transform(_load_typed_listings(spark, data_dir))
    return scored_df.select(
        *LISTING_KEY, "side", label, "n_filled", features, "prediction"
    )


def _load_typed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_columns(hash_split(read_table(spark, data_dir, "listings")))
