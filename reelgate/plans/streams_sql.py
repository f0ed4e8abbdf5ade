"""DuckDB reference queries for ``reelgate.plans.streams``."""

from reelgate.plans.pairing_sql import PAIRING_CTE, RATED_COLUMNS_SQL, build_pairing_cte

PUBLISHED_SQL = (
    f"{PAIRING_CTE} SELECT {RATED_COLUMNS_SQL}, headers FROM pairs WHERE score > 50"
)

PUBLISHED_WITH_TTL_SQL = f"{build_pairing_cte(limit_hours=72)} SELECT {RATED_COLUMNS_SQL} FROM pairs WHERE score > 50"

PUBLISHED_ON_TIME_SQL = f"""
    {build_pairing_cte("(SELECT * FROM records WHERE NOT is_late)", clock="ts")}
    SELECT {RATED_COLUMNS_SQL} FROM pairs WHERE score > 50"""
