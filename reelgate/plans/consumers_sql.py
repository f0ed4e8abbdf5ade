"""DuckDB SQL equivalents of the jobs in ``reelgate.plans.consumers``."""

from reelgate.plans.pairing_sql import PAIRING_CTE, build_pairing_cte

FIRST_DELIVERIES_SQL = """
    SELECT movie_key, title, rating, ts, partition_no, log_offset, arrived_at FROM published_records
    QUALIFY row_number() OVER (
        PARTITION BY movie_key, title, rating, ts ORDER BY arrived_at, partition_no, log_offset) = 1"""

CATALOG_SQL = f"""
    {PAIRING_CTE},
    listed AS (
        SELECT * FROM published_records
        QUALIFY row_number() OVER (
            PARTITION BY movie_key ORDER BY arrived_at DESC, partition_no DESC, log_offset DESC) = 1
    ),
    fresh AS (SELECT * FROM pairs WHERE score > 50 QUALIFY n = max(n) OVER (PARTITION BY movie_key))
    SELECT movie_key, coalesce(f.title, l.title) AS title, coalesce(f.score, l.rating) AS rating,
        coalesce(f.ts, l.ts) AS ts,
        CASE WHEN f.ts IS NULL THEN 'kept' WHEN l.ts IS NULL THEN 'inserted' ELSE 'updated' END AS change_kind
    FROM listed l FULL JOIN fresh f USING (movie_key)"""

RATED_HISTORY_SQL = f"""
    {PAIRING_CTE},
    openings AS (
        SELECT * FROM pairs WHERE score > 50
        WINDOW published AS (PARTITION BY movie_key ORDER BY n)
        QUALIFY title IS DISTINCT FROM lag(title) OVER published OR score IS DISTINCT FROM lag(score) OVER published
    )
    SELECT movie_key, row_number() OVER versions AS version_no, title, score AS rating, arrived_at AS valid_from,
        lead(arrived_at) OVER versions AS valid_to
    FROM openings WINDOW versions AS (PARTITION BY movie_key ORDER BY n)"""

STALE_APPROVALS_SQL = f"""
    {PAIRING_CTE},
    approvals AS (SELECT * FROM pairs WHERE score > 50 QUALIFY n = max(n) OVER (PARTITION BY movie_key))
    SELECT a.movie_key, a.title AS published_title, a.score AS published_rating, a.arrived_at AS published_at,
        arg_max(p.score, p.n) AS latest_score, count(*) AS failed_since
    FROM approvals a JOIN pairs p ON p.room = a.room AND p.n > a.n
    GROUP BY ALL"""

_PAIR_MEMBERS_SQL = """
    SELECT movie_partition, movie_offset, rating_partition, rating_offset, movie_key, title, score AS rating
    FROM pairs WHERE score > 50"""
CORRECTIONS_SQL = f"""
    WITH provisional AS MATERIALIZED ({build_pairing_cte("(SELECT * FROM records WHERE NOT is_late)", clock="ts")} {_PAIR_MEMBERS_SQL}),
    complete AS MATERIALIZED ({build_pairing_cte(clock="ts")} {_PAIR_MEMBERS_SQL})
    SELECT *, 'retract' AS change_kind FROM (FROM provisional EXCEPT FROM complete)
    UNION ALL
    SELECT *, 'add' FROM (FROM complete EXCEPT FROM provisional)"""

_RESULT_COUNTS_SQL = "SELECT movie_key, title, score, count(*) AS copies FROM pairs WHERE score > 50 GROUP BY ALL"
ORDER_SENSITIVE_KEYS_SQL = f"""
    SELECT movie_key, coalesce(sum(a.copies), 0)::BIGINT AS by_arrival, coalesce(sum(t.copies), 0)::BIGINT AS by_ts,
        sum(least(coalesce(a.copies, 0), coalesce(t.copies, 0)))::BIGINT AS in_both
    FROM ({PAIRING_CTE} {_RESULT_COUNTS_SQL}) a FULL JOIN ({build_pairing_cte(clock="ts")} {_RESULT_COUNTS_SQL}) t USING (movie_key, title, score)
    GROUP BY movie_key HAVING bool_or(a.copies IS DISTINCT FROM t.copies)"""
