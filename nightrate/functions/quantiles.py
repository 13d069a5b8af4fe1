"""Approximate quantiles from a mergeable sketch."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightrate.functions.literals import double_array

# The KLL sketch is exact for up to this many values. Above that, rank error is below 0.04% for 99% of ranks.
_SKETCH_SIZE = 8_192


def approx_percentile_map(value: Column, percentiles: Sequence[int]) -> Column:
    """Aggregate doubles into a map from each percentile to an observed value near it, or to null if there are none."""
    sketch = F.kll_sketch_agg_double(value, _SKETCH_SIZE)
    quantiles = F.kll_sketch_get_quantile_double(
        sketch, double_array(percentile / 100 for percentile in percentiles)
    )
    nulls = F.array_repeat(F.lit(None), len(percentiles))
    return F.map_from_arrays(
        F.lit(list(percentiles)), F.when(F.count(value) > 0, quantiles).otherwise(nulls)
    )
