"""DuckDB reference queries for ``reelgate.plans.recovery``."""

from reelgate.plans.backfill_sql import LOAD_NO_SQL
from reelgate.plans.pairing_sql import PAIRING_CTE, RATED_COLUMNS_SQL, build_pairing_cte

PUBLISHED_BY_RUN_SQL = f"{PAIRING_CTE} SELECT {RATED_COLUMNS_SQL}, {LOAD_NO_SQL} AS run_no FROM pairs WHERE score > 50"

PUBLISHED_BY_PHASE_SQL = f"""
    {PAIRING_CTE}
    SELECT {RATED_COLUMNS_SQL}, if(arrival_day < DATE '2024-03-21', 'backfill', 'stream') AS phase FROM pairs WHERE score > 50"""

_COMPACTED_CHANGELOG_SQL = """(
    SELECT * FROM (
        SELECT *, count(*) OVER (PARTITION BY store, movie_key) AS writes
        FROM (SELECT DISTINCT * FROM store_changelog)
        QUALIFY row_number() OVER (PARTITION BY store, movie_key ORDER BY arrived_at, partition_no, log_offset) = writes
    )
    WHERE store = 'MOVIES-STORE' AND title IS NOT NULL OR store = 'RATINGS-STORE' AND score IS NOT NULL
    )"""

STORE_SNAPSHOT_SQL = f"""
    SELECT store, movie_key, title, rating, movie_id, score, ts, writes,
        count(*) OVER (PARTITION BY movie_key) = 2 AS in_both
    FROM {_COMPACTED_CHANGELOG_SQL}"""

KEYS_IN_BOTH_STORES_SQL = f"""
    WITH kept AS MATERIALIZED {_COMPACTED_CHANGELOG_SQL}
    SELECT movie_key, m.title, r.score, m.partition_no AS movie_partition, r.partition_no AS rating_partition,
        greatest(m.arrived_at, r.arrived_at) AS stranded_since, r.score > 50 AS would_pass
    FROM kept m JOIN kept r USING (movie_key)
    WHERE m.store = 'MOVIES-STORE' AND r.store = 'RATINGS-STORE'
    """

_RESTORED_STATE_SQL = f"(SELECT *, if(store = 'MOVIES-STORE', 'movie', 'rating') AS side FROM {_COMPACTED_CHANGELOG_SQL})"
PUBLISHED_AFTER_RECOVERY_SQL = f"""
    {build_pairing_cte(restored=_RESTORED_STATE_SQL)}
    SELECT {RATED_COLUMNS_SQL}, met_n < 0 AS restored FROM pairs WHERE score > 50"""

_UNREAD_RECORDS_SQL = """(
    SELECT r.* FROM records r
    LEFT JOIN (
        SELECT * FROM committed_offsets WHERE group_name = 'rating-gate'
        QUALIFY row_number() OVER (PARTITION BY topic, partition_no ORDER BY commit_id DESC) = 1
    ) c ON c.topic = if(r.side = 'movie', 'MOVIES', 'RATINGS') AND c.partition_no = r.partition_no
    WHERE c.next_offset IS NULL OR r.log_offset >= c.next_offset
    )"""
PUBLISHED_FROM_OFFSETS_SQL = f"{build_pairing_cte(_UNREAD_RECORDS_SQL)} SELECT {RATED_COLUMNS_SQL} FROM pairs WHERE score > 50"

STATE_ENTRIES_SQL = f"""
    {PAIRING_CTE}
    SELECT movie_key, if(side = 'movie', 'MOVIES-STORE', 'RATINGS-STORE') AS store, title, rating, movie_id, score
    FROM waiting"""

STATE_CHANGELOG_SQL = f"""
    {PAIRING_CTE}
    SELECT if(side = 'movie', 'MOVIES-STORE', 'RATINGS-STORE') AS store,
        if(effect IN ('waits', 'replaces'), 'put', 'delete') AS op, movie_key, side, partition_no, log_offset,
        if(op = 'put', title, NULL) AS title, if(op = 'put', score, NULL) AS score
    FROM outcomes WHERE effect != 'rejected'
    UNION ALL
    SELECT if(side = 'movie', 'RATINGS-STORE', 'MOVIES-STORE'), 'delete', movie_key, side, partition_no, log_offset,
        NULL, NULL
    FROM pairs"""
