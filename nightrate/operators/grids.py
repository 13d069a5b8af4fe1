"""Expand user-defined hyperparameter grids into numbered candidates."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Model families supported in stored grids, in candidate order, with their parameters and defaults.
GRID_FAMILIES = {
    "linear": {"penalty": 0.0, "l1_share": 0.0},
    "glm": {"penalty": 0.0},
    "tree": {"min_gain": 0.0, "max_depth": 5.0},
}
GRID_PARAMETERS = ("penalty", "l1_share", "min_gain", "max_depth")

_MAX_TREE_DEPTH = 30


def _family_supports_param(parameter: str) -> Column:
    return F.col("model_family").isin(
        [family for family, params in GRID_FAMILIES.items() if parameter in params]
    )


def _explode_families(entries: DataFrame) -> DataFrame:
    families = F.when(
        F.col("model_family").isNull(), F.lit(list(GRID_FAMILIES))
    ).otherwise(F.array("model_family"))
    return entries.withColumn("model_family", F.explode(families))


def find_ignored_entries(entries: DataFrame) -> DataFrame:
    """Return entries with an unknown model family, or a parameter unsupported by a family they apply to."""
    supported = F.array_compact(
        F.array(
            *[
                F.when(_family_supports_param(parameter), parameter)
                for parameter in GRID_PARAMETERS
            ]
        )
    )
    reason = F.when(~F.col("model_family").isin(*GRID_FAMILIES), "family").when(
        ~F.array_contains(supported, F.col("param_name")), "parameter"
    )
    flagged_df = _explode_families(entries).select(
        "entry_id", "grid_name", "model_family", "param_name", reason.alias("unknown")
    )
    return flagged_df.filter(F.col("unknown").isNotNull())


def _resolve_param_values(parameter: str) -> Column:
    """Aggregate a family's entries to the latest value list for `parameter`, falling back to its default."""
    is_override = (
        _family_supports_param(parameter)
        & (F.col("param_name") == parameter)
        & F.col("param_values").isNotNull()
    )
    default = next(
        params[parameter] for params in GRID_FAMILIES.values() if parameter in params
    )
    latest_values = F.max_by("param_values", F.when(is_override, F.col("entry_id")))
    return F.coalesce(
        latest_values, F.array(F.when(_family_supports_param(parameter), default))
    ).alias(f"{parameter}_list")


def _is_valid_param(parameter: str) -> Column:
    value = F.col(parameter)
    constraints = {
        "l1_share": value <= 1,
        "max_depth": (value <= _MAX_TREE_DEPTH) & (value == F.rint(value)),
    }
    in_range = (value >= 0) & constraints.get(parameter, value < float("inf"))
    return ~_family_supports_param(parameter) | in_range.eqNullSafe(True)


def expand_grids(entries: DataFrame) -> DataFrame:
    """Return one row per grid, family and parameter combination, with `candidate_no` and `is_valid`.

    Candidates are numbered by family and then in list order, with the last parameter varying fastest. Numbers are
    derived from list positions, so each window partition holds at most three rows, one per family.
    """
    param_lists = (
        _explode_families(entries)
        .filter(F.col("model_family").isin(*GRID_FAMILIES))
        .groupBy("grid_name", "model_family")
        .agg(*map(_resolve_param_values, GRID_PARAMETERS))
    )
    family_order = F.array_position(F.lit(list(GRID_FAMILIES)), F.col("model_family"))
    window = (
        Window.partitionBy("grid_name")
        .orderBy(family_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_candidates = math.prod(
        F.size(f"{parameter}_list") for parameter in GRID_PARAMETERS
    )
    grid_df = param_lists.withColumn(
        "n_before", F.zeroifnull(F.sum(n_candidates).over(window))
    )

    position, is_valid = F.lit(0), F.lit(True)
    for parameter in GRID_PARAMETERS:
        grid_df = grid_df.select(
            "*",
            F.posexplode(f"{parameter}_list").alias(f"{parameter}_position", parameter),
        )
        position = position * F.size(f"{parameter}_list") + F.col(
            f"{parameter}_position"
        )
        is_valid &= _is_valid_param(parameter)
    candidate_no = (F.col("n_before") + position + 1).cast("int").alias("candidate_no")
    return grid_df.select(
        "grid_name",
        candidate_no,
        "model_family",
        *GRID_PARAMETERS,
        is_valid.alias("is_valid"),
    )
