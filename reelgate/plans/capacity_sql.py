"""DuckDB reference queries for ``reelgate.plans.capacity``, including exact values for its approximate reports."""

from reelgate.plans.pairing_sql import (
    LAST_ARRIVAL_SQL,
    PAIRING_CTE,
    RECORDS_CTE,
    build_pairing_cte,
)

COUNTS_BY_TTL_SQL = " UNION ALL ".join(f"""(
    {build_pairing_cte(limit_hours=hours)}
    SELECT {hours} AS limit_hours, (SELECT count(*) FROM pairs) AS pairs,
        (SELECT count(*) FROM pairs WHERE score > 50) AS published,
        count(*) FILTER (arrived_at + INTERVAL {hours} HOURS < {LAST_ARRIVAL_SQL}) AS expired,
        count(*) FILTER (arrived_at + INTERVAL {hours} HOURS >= {LAST_ARRIVAL_SQL}) AS waiting
    FROM waiting)""" for hours in (1, 6, 24, 72, 168))

COUNTS_BY_THRESHOLD_SQL = f"""
    {PAIRING_CTE}
    SELECT threshold::INT AS threshold,
        (SELECT count(*) FROM pairs WHERE score > threshold) AS published,
        (SELECT count(*) FROM pairs WHERE score <= threshold) AS withheld,
        (SELECT count(DISTINCT movie_key) FROM pairs WHERE score > threshold) AS published_keys
    FROM range(101) AS thresholds(threshold)"""

_WAITING_AT_END_OF_DAY = "w.arrival_day <= d.arrival_day AND coalesce(w.end_day, DATE '9999-12-31') > d.arrival_day"
DAILY_STATE_SIZE_SQL = f"""
    {PAIRING_CTE}
    SELECT d.arrival_day, count(*) FILTER (w.side = 'movie') AS waiting_movies,
        count(*) FILTER (w.side = 'rating') AS waiting_ratings, coalesce(sum(strlen(w.title)), 0)::BIGINT AS title_bytes
    FROM (SELECT DISTINCT arrival_day FROM records) d LEFT JOIN waits w ON {_WAITING_AT_END_OF_DAY}
    GROUP BY d.arrival_day"""

WAITING_BY_AGE_SQL = f"""
    {PAIRING_CTE},
    aged AS (
        SELECT *, epoch_us({LAST_ARRIVAL_SQL}) - epoch_us(arrived_at) AS age, room IN (SELECT room FROM pairs) AS paired
        FROM waiting
    )
    SELECT side, list_max(list_filter([0, 1, 6, 24, 72, 168], lambda hours: hours * 3600000000 <= age)) AS from_hours,
        count(*) AS records, count(*) FILTER (NOT paired) AS never_paired, min(arrived_at) AS oldest
    FROM aged GROUP BY ALL"""

SORTED_WAIT_TIMES_SQL = f"""
    {PAIRING_CTE}
    SELECT arrival_day, side AS completed_by,
        list_sort(list((epoch_us(arrived_at) - epoch_us(met_arrived_at)) // 1000000)) AS waits
    FROM pairs GROUP BY ALL"""

EXACT_ACTIVE_KEYS_SQL = f"""
    WITH {RECORDS_CTE},
    seen AS (SELECT DISTINCT arrival_day, movie_key FROM records WHERE movie_key IS NOT NULL)
    SELECT d.arrival_day, count(DISTINCT movie_key) FILTER (s.arrival_day = d.arrival_day) AS day_keys,
        count(DISTINCT movie_key) FILTER (s.arrival_day >= d.arrival_day - 6) AS week_keys,
        count(DISTINCT movie_key) AS total_keys
    FROM (SELECT DISTINCT arrival_day FROM seen) d JOIN seen s ON s.arrival_day <= d.arrival_day
    GROUP BY d.arrival_day"""
