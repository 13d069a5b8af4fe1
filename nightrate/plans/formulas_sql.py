"""DuckDB reference queries for the feature vectors built by the jobs in `formulas`."""

from nightrate.columns import FEATURES
from nightrate.plans.preparation_sql import MODEL_ROWS, PREPARED_LISTINGS

_KEY_AND_LABEL_COLUMNS = "listing_id, snapshot_date, price AS label"
_MAIN_EFFECT_COLUMNS = ", ".join(
    name for name in FEATURES if name not in ("availability_60", "availability_90")
)


def _one_hot_sql(column: str) -> str:
    levels_sql = f"""
        SELECT coalesce(list(level ORDER BY n DESC, level), [])[:-2]
        FROM (SELECT coalesce({column}, '') AS level, count(*) AS n FROM model WHERE side = 'train' GROUP BY level)
    """
    return f"list_transform(({levels_sql}), lambda level: (level = coalesce({column}, ''))::double)"


DEFAULT_FEATURES = f"SELECT {_KEY_AND_LABEL_COLUMNS}, [{', '.join(FEATURES)}] AS features FROM ({PREPARED_LISTINGS})"

INTERACTION_FEATURES = f"""
    SELECT {_KEY_AND_LABEL_COLUMNS}, [{_MAIN_EFFECT_COLUMNS}, accommodates * bedrooms, accommodates * beds, bedrooms * beds] AS features
    FROM ({MODEL_ROWS})
"""

CATEGORY_FEATURES = f"""
    WITH model AS MATERIALIZED ({MODEL_ROWS})
    SELECT {_KEY_AND_LABEL_COLUMNS}, [accommodates] || {_one_hot_sql("room_type")} || {_one_hot_sql("property_type")} AS features
    FROM model
"""
