"""DuckDB reference queries for ``reelgate.plans.backfill``."""

from reelgate.plans.pairing_sql import PAIRING_CTE, RATED_COLUMNS_SQL, build_pairing_cte

PUBLISHED_BY_DAY_SQL = f"{PAIRING_CTE} SELECT {RATED_COLUMNS_SQL}, headers, arrival_day FROM pairs WHERE score > 50"

PUBLISHED_IN_EVENT_TIME_SQL = f"{build_pairing_cte(clock='ts')} SELECT {RATED_COLUMNS_SQL} FROM pairs WHERE score > 50"

_RECORDS_WITH_LOG_CLOCK_SQL = "(SELECT *, max(ts) OVER (PARTITION BY side, partition_no ORDER BY log_offset) AS log_clock FROM records)"
PUBLISHED_BY_PARTITION_SQL = f"""
    {build_pairing_cte(_RECORDS_WITH_LOG_CLOCK_SQL, clock="log_clock", keys="partition_no, movie_key")}
    SELECT {RATED_COLUMNS_SQL} FROM pairs WHERE score > 50"""

_DEDUPLICATED_RECORDS_SQL = """(
    SELECT * FROM (SELECT *, list_filter(headers, lambda h: h.key = 'msg-id')[-1].value AS message_id FROM records)
    QUALIFY message_id IS NULL OR row_number() OVER (
        PARTITION BY side, movie_key, message_id ORDER BY arrived_at, partition_no, log_offset) = 1
    )"""
PUBLISHED_WITHOUT_RETRIES_SQL = f"{build_pairing_cte(_DEDUPLICATED_RECORDS_SQL)} SELECT {RATED_COLUMNS_SQL} FROM pairs WHERE score > 50"

_LOAD_NO_TEMPLATE = "1 + ({0} >= TIMESTAMPTZ '2024-03-11 00:00:00+00')::INT + ({0} >= TIMESTAMPTZ '2024-03-21 00:00:00+00')::INT"
LOAD_NO_SQL = _LOAD_NO_TEMPLATE.format("arrived_at")
PUBLISHED_BY_LOAD_SQL = f"""
    {PAIRING_CTE}
    SELECT {RATED_COLUMNS_SQL}, {LOAD_NO_SQL} AS load_no, {_LOAD_NO_TEMPLATE.format("met_arrived_at")} < load_no AS carried
    FROM pairs WHERE score > 50"""
