"""DuckDB reference queries for the exact jobs in `simulation`."""

_POINTS = """(
    SELECT *, (abs(floor(x)) + abs(floor(y)) = 0) IS TRUE AS usable, usable AND x * x + y * y < 1 AS hit
    FROM sample_points
)"""

_HIT_RATIO = "(hits / nullif(n_points, 0))"
_ESTIMATE_COLUMNS = f"4 * {_HIT_RATIO} AS pi_estimate, 4 * sqrt({_HIT_RATIO} * (1 - {_HIT_RATIO}) / n_points) AS std_error"

RUN_ESTIMATES = f"""
    SELECT *, {_ESTIMATE_COLUMNS}
    FROM (
        SELECT run_id, count(*) FILTER (usable) AS n_points, count(*) FILTER (NOT usable) AS n_skipped,
               count(*) FILTER (hit) AS hits
        FROM {_POINTS} GROUP BY run_id
    )
"""

RUNNING_ESTIMATES = f"""
    SELECT *, {_ESTIMATE_COLUMNS}
    FROM (
        SELECT DISTINCT run_id, batch_no,
               count(*) FILTER (usable) OVER so_far AS n_points, count(*) FILTER (hit) OVER so_far AS hits
        FROM {_POINTS} WINDOW so_far AS (PARTITION BY run_id ORDER BY batch_no)
    )
"""
