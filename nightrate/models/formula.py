"""Build labels, feature vectors and models from R-style formulas using MLlib's `RFormula`.

String columns are first encoded by level frequency rank. This treats null and '' as one regular level, breaks
frequency ties by code point, and maps levels unseen in training to the reference level instead of failing.
"""

import logging
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

from pyspark.errors import IllegalArgumentException
from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import RFormula, RFormulaModel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from nightrate.columns import FEATURES, LABEL
from nightrate.functions.missing import all_finite
from nightrate.models.mllib import get_coefficients
from nightrate.session import cached, create_small_dataframe

log = logging.getLogger(__name__)

# MLlib stores every feature name in the query plan, which limits how many features a formula can produce.
MAX_LEVELS = 500_000
MAX_LEVEL_BYTES = 64 << 20

_DOT_PATTERN = re.compile(r"(?<![\w.])\.(?![\w.])")
_NAME_PATTERN = re.compile(r"(?<!\w)[^\W\d]\w*")
_INPUT_TERM_PATTERN = re.compile(r"formula_input_(\d+)(?:_#(\d+))?")
_OUTPUT_COLUMN = "formula_output"

# The column names in a formula term: one for a main effect, several for an interaction.
Term = tuple[str, ...]


def default_formula(columns: Iterable[str], label_col: str = LABEL) -> str:
    """Return a formula that regresses the label on all other columns."""
    return f"{label_col} ~ " + " + ".join(name for name in columns if name != label_col)


def _expand_dot(formula: str, dot: Sequence[str]) -> str:
    """Expand '.' to the columns in `dot`, so that label, ID and split columns do not become features."""
    label_col = formula.partition("~")[0].strip()
    return _DOT_PATTERN.sub(
        f"({' + '.join(name for name in dot if name != label_col)})", formula
    )


class ParsedFormula(NamedTuple):
    """A formula with its dots, powers and term removals resolved."""

    label: str
    terms: tuple[Term, ...]
    has_intercept: bool

    @property
    def columns(self) -> list[str]:
        """The distinct columns used by the formula, label first. Removed terms are ignored."""
        return list(
            dict.fromkeys([self.label, *(name for term in self.terms for name in term)])
        )


def parse_formula(formula: str, dot: Sequence[str] = FEATURES) -> ParsedFormula:
    """Parse a formula without reading any data."""
    try:
        return _parse_with_rformula(_expand_dot(formula, dot))
    except IllegalArgumentException as error:
        raise ValueError(f"{formula!r} is not a valid formula.") from error


@cache
def _parse_with_rformula(formula: str) -> ParsedFormula:
    """Parse with `RFormula`, treating every column as numeric so that each term yields exactly one feature."""
    names = list(dict.fromkeys(_NAME_PATTERN.findall(formula)))
    template_df = (
        SparkSession.active()
        .range(0)
        .selectExpr(*[f"0D AS {_input_column_name(i)}" for i in range(len(names))])
    )
    encoder = RFormula(
        formula=_NAME_PATTERN.sub(
            lambda match: _input_column_name(names.index(match[0])), formula
        )
    ).fit(template_df)
    terms = tuple(
        tuple(term.split(":"))
        for term in _get_term_names(encoder.transform(template_df), names, {})
    )
    return ParsedFormula(names[0], terms, "hasIntercept=false" not in str(encoder))


def _input_column_name(index: int) -> str:
    """Return the name of the temporary copy that `RFormula` reads, so the source column stays unchanged."""
    return f"formula_input_{index}"


def _level_code(rank: Column) -> Column:
    return F.concat(F.lit("#"), F.lpad(rank.cast("string"), len(str(MAX_LEVELS)), "0"))


@dataclass(frozen=True)
class FittedFormula:
    """A fitted formula encoder with its columns, categorical levels (most frequent first) and feature names."""

    columns: Sequence[str]
    levels: Mapping[str, Sequence[str]]
    terms: Sequence[str]
    encoder: RFormulaModel

    @property
    def numbers(self) -> list[str]:
        """The numeric columns on the right-hand side."""
        return [name for name in self.columns[1:] if name not in self.levels]

    def transform(self, df: DataFrame, missing_as: float | None = None) -> DataFrame:
        """Add the `features` vector, and `label` if available. Missing numeric values raise an error by default."""
        input_cols = {
            name: _input_column_name(index) for index, name in enumerate(self.columns)
        }
        if self.columns[0] not in df.columns:
            del input_cols[self.columns[0]]
        numeric_exprs = {
            alias: F.col(name).cast("double")
            for name, alias in input_cols.items()
            if name not in self.levels
        }
        df = df.withColumns(numeric_exprs)
        if missing_as is not None:
            df = df.fillna(missing_as, list(numeric_exprs))
        for name in self.levels:
            df = self._with_level_code(df, name, input_cols[name])
        return self.encoder.transform(df).drop(*input_cols.values())

    def _with_level_code(
        self, df: DataFrame, input_col: str, output_col: str
    ) -> DataFrame:
        levels = self.levels[input_col]
        if len(levels) < 2:
            return df.withColumn(output_col, F.lit(1.0))
        ranks_df = create_small_dataframe(
            df.sparkSession, enumerate(levels), "level_rank int, level_text string"
        )
        return (
            df.join(
                F.broadcast(ranks_df),
                F.coalesce(input_col, F.lit("")) == F.col("level_text"),
                "left",
            )
            .withColumn(
                output_col,
                _level_code(F.coalesce("level_rank", F.lit(len(levels) - 1))),
            )
            .drop("level_rank", "level_text")
        )


@dataclass(frozen=True)
class FormulaModel:
    """An MLlib regressor fitted on a formula's features."""

    formula: FittedFormula
    regressor: Transformer

    @property
    def features(self) -> Sequence[str]:
        """The formula's feature names, such as 'beds:bedrooms' or 'room_type[Private room]'."""
        return self.formula.terms

    def coefficients(self) -> dict[str, float] | None:
        """Return the coefficients by feature name, including 'intercept', or None if the model has none."""
        return get_coefficients(self.regressor, self.features)

    def transform(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column, which is null where any numeric predictor is not finite."""
        scored_df = self.regressor.transform(self.formula.transform(df, missing_as=0.0))
        scored_df = scored_df.withColumn(
            output_col, F.when(all_finite(*self.formula.numbers), F.col(_OUTPUT_COLUMN))
        )
        return scored_df.drop(
            *{"label", "features", _OUTPUT_COLUMN}.difference(df.columns)
        )


def fit_formula(
    train_df: DataFrame, formula: str, dot: Sequence[str] = FEATURES
) -> FittedFormula:
    """Fit a formula encoder on typed training data. Takes one scan if the formula uses string columns, else none."""
    log.info("Using the formula %s", formula)
    parsed = parse_formula(formula, dot)
    columns = parsed.columns
    string_cols = get_text_columns(train_df, columns)
    if columns[0] in string_cols:
        raise ValueError(f"The label {columns[0]!r} is text, not a number.")
    levels = _learn_levels(train_df, string_cols)

    # A single-level string column has only the reference level, so it produces no indicator.
    constant_terms = [(name,) for name in string_cols if len(levels[name]) < 2]
    terms = [
        ":".join(_input_column_name(columns.index(name)) for name in term)
        for term in parsed.terms
        if term not in constant_terms
    ]
    aliased_formula = f"{_input_column_name(0)} ~ " + " + ".join(
        [*terms, "1" if parsed.has_intercept else "0"]
    )

    # RFormula only needs the column types and each level's code.
    codes = {
        name: _level_code(F.col("id") % len(values))
        for name, values in levels.items()
        if len(values) > 1
    }
    template_df = train_df.sparkSession.range(
        0, max([1, *map(len, levels.values())]), 1, 1
    )
    template_df = template_df.select(
        *[
            codes.get(name, F.lit(0.0)).alias(_input_column_name(i))
            for i, name in enumerate(columns)
        ]
    )
    encoder = RFormula(
        formula=aliased_formula, stringIndexerOrderType="alphabetAsc"
    ).fit(template_df)
    return FittedFormula(
        columns,
        levels,
        _get_term_names(encoder.transform(template_df), columns, levels),
        encoder,
    )


def fit_formula_model(
    train_df: DataFrame,
    formula: str,
    regressor: Estimator,
    dot: Sequence[str] = FEATURES,
) -> FormulaModel | None:
    """Fit a regressor on rows where all of the formula's numeric columns are finite; return None if there are none.

    '- 1' in the formula disables the regressor's intercept.
    """
    parsed = parse_formula(formula, dot)
    string_cols = get_text_columns(train_df, parsed.columns)
    is_complete = all_finite(
        *[name for name in parsed.columns if name not in string_cols]
    )
    with cached(train_df.select(*parsed.columns).filter(is_complete)) as complete_df:
        if not complete_df.count():
            return None
        fitted = fit_formula(complete_df, formula, dot)
        estimator = (
            regressor.copy()
            .setFeaturesCol("features")
            .setLabelCol("label")
            .setPredictionCol(_OUTPUT_COLUMN)
        )
        if estimator.hasParam("fitIntercept") and not parsed.has_intercept:
            estimator.setFitIntercept(False)
        return FormulaModel(
            fitted,
            estimator.fit(fitted.transform(complete_df).select("label", "features")),
        )


def collect_ranked_levels(
    df: DataFrame, columns: Sequence[str], weight: Column | None = None
) -> list[Row]:
    """Collect `term`, `level_text` and `n_rows` per categorical level, most frequent first. Nulls count as ''."""
    if not columns:
        return []
    level_map = F.create_map(
        *[
            expr
            for name in columns
            for expr in (F.lit(name), F.coalesce(name, F.lit("")))
        ]
    )
    weight = F.lit(1) if weight is None else weight
    unpivoted_df = df.select(
        F.explode(level_map).alias("term", "level_text"), weight.alias("n_rows")
    )
    with cached(
        unpivoted_df.groupBy("term", "level_text").agg(F.sum("n_rows").alias("n_rows"))
    ) as counts_df:
        n_levels, n_bytes = counts_df.agg(
            F.count("*"), F.zeroifnull(F.sum(F.octet_length("level_text")))
        ).first()
        if n_levels > MAX_LEVELS or n_bytes > MAX_LEVEL_BYTES:
            raise ValueError(
                f"{columns} have {n_levels} levels in {n_bytes} bytes: free text, not categories."
            )
        return sorted(
            counts_df.collect(),
            key=lambda level: (-level.n_rows, level.level_text, level.term),
        )


def get_text_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the formula columns that have string type."""
    dtypes = dict(df.dtypes)
    if missing_cols := [name for name in columns if name not in dtypes]:
        raise ValueError(
            f"The formula names {missing_cols}, which the rows do not have."
        )
    return [name for name in columns if dtypes[name] == "string"]


def _learn_levels(train_df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    ranked_levels = collect_ranked_levels(train_df, columns)
    return {
        name: [level.level_text for level in ranked_levels if level.term == name]
        for name in columns
    }


def _get_term_names(
    encoded_df: DataFrame, columns: Sequence[str], levels: Mapping[str, Sequence[str]]
) -> list[str]:
    """Read feature names from the vector column's metadata, restoring the original column and level names."""

    def decode_name(match: re.Match) -> str:
        name = columns[int(match[1])]
        return name if match[2] is None else f"{name}[{levels[name][int(match[2])]}]"

    attrs_by_type = encoded_df.schema["features"].metadata["ml_attr"].get("attrs", {})
    sorted_attrs = sorted(
        (attr["idx"], attr["name"])
        for attrs in attrs_by_type.values()
        for attr in attrs
    )
    return [_INPUT_TERM_PATTERN.sub(decode_name, name) for _, name in sorted_attrs]
