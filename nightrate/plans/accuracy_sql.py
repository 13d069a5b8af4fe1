"""DuckDB reference queries for the jobs in `accuracy` that produce exact results."""

_IS_FINITE_PAIR = "isfinite(label) AND isfinite(prediction)"
_FINITE_PAIRS = f"(SELECT * FROM prediction_log WHERE {_IS_FINITE_PAIR})"


def grouped_metrics_sql(source: str, keys: str) -> str:
    """Build a query for the pair counts and five regression metrics of `source`, grouped by `keys`."""
    return f"""
        SELECT {keys}, count(y) AS n_pairs, count(*) - count(y) AS n_skipped,
               sqrt(avg((y - p) ** 2)) AS rmse, avg((y - p) ** 2) AS mse, avg(abs(y - p)) AS mae,
               CASE WHEN min(y) < max(y) THEN 1 - mse / var_pop(y) END AS r2,
               avg((p - mean_label) ** 2) AS explained_var
        FROM (
            SELECT {keys}, CASE WHEN {_IS_FINITE_PAIR} THEN label END AS y, CASE WHEN {_IS_FINITE_PAIR} THEN prediction END AS p,
                   avg(y) OVER (PARTITION BY {keys}) AS mean_label
            FROM {source}
        )
        GROUP BY {keys}
    """


REGRESSION_METRICS = grouped_metrics_sql("prediction_log", "model_name")

PAIR_BINS = f"""
    SELECT model_name,
           least(greatest(floor(label / 25), -40), 200)::integer AS label_bin,
           least(greatest(floor(prediction / 25), -40), 200)::integer AS prediction_bin,
           count(*) AS n_pairs
    FROM {_FINITE_PAIRS} GROUP BY ALL
"""

WORST_PREDICTIONS = f"""
    SELECT model_name, market,
           row_number() OVER (PARTITION BY model_name, market ORDER BY abs_error DESC, log_id)::integer AS place,
           log_id, listing_id, label, prediction, abs_error
    FROM (SELECT *, abs(label - prediction) AS abs_error FROM {_FINITE_PAIRS})
    QUALIFY place <= 10
"""

PREDICTION_DECILES = f"""
    SELECT model_name, (1 + 10 * n_smaller // n)::integer AS decile,
           count(*) AS n_pairs, avg(prediction) AS mean_prediction, avg(label) AS mean_label
    FROM (
        SELECT *, rank() OVER (PARTITION BY model_name ORDER BY prediction) - 1 AS n_smaller,
               count(*) OVER (PARTITION BY model_name) AS n
        FROM {_FINITE_PAIRS}
    )
    GROUP BY ALL
"""
