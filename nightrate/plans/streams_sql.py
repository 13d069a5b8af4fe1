"""DuckDB reference queries for the results of the jobs in `streams` once all input is processed."""

from nightrate.plans.accuracy_sql import grouped_metrics_sql
from nightrate.plans.ingest_sql import FILE_CHECKS, PREPARED_RECORDS
from nightrate.plans.preparation_sql import (
    PASSES_RULES,
    render_per_column,
    parse_columns_sql,
)
from nightrate.plans.profiles_sql import cell_state_counts_sql


def _to_utc_sql(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


LOADED_FILES = f"""
    SELECT file_id, status, count(price) AS n_loaded, sum(price) AS price_total
    FROM ({FILE_CHECKS}) LEFT JOIN ({PREPARED_RECORDS}) USING (file_id)
    GROUP BY ALL
"""

CURRENT_LISTINGS = f"""
    WITH observations AS (
        SELECT listing_id, snapshot_date::timestamp AS seen_at, NULL AS event_id, {render_per_column("{name}")} FROM listings
        UNION ALL
        SELECT listing_id, {_to_utc_sql("scraped_at")}, event_id, {render_per_column("{name}")} FROM listing_feed
        WHERE listing_id IS NOT NULL AND scraped_at IS NOT NULL
    ), latest AS (
        SELECT * EXCLUDE (seen_at) FROM observations
        QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY seen_at DESC, event_id DESC NULLS LAST) = 1
    )
    SELECT * FROM ({parse_columns_sql("latest")}) WHERE {PASSES_RULES}
"""

_DATED_EVENTS = f"(SELECT DISTINCT *, {_to_utc_sql('scraped_at')}::date AS scrape_day FROM listing_feed)"
DAILY_MISSING_COUNTS = f"""
    SELECT scrape_day, column_name, n_rows AS n_events, n_null, n_empty, n_unreadable, n_nan
    FROM ({cell_state_counts_sql(_DATED_EVENTS, "scrape_day")})
"""

_DATED_LOG = (
    f"(SELECT *, {_to_utc_sql('scored_at')}::date AS score_day FROM prediction_log)"
)
DAILY_METRICS = f"SELECT * EXCLUDE (mse, explained_var) FROM ({grouped_metrics_sql(_DATED_LOG, 'model_name, score_day')})"
