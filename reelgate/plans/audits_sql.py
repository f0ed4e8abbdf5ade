"""DuckDB reference queries for ``reelgate.plans.audits``."""

from reelgate.plans.pairing_sql import PAIRING_CTE

PAIR_LINEAGE_SQL = f"""
    {PAIRING_CTE}
    SELECT movie_key, movie_partition, movie_offset, rating_partition, rating_offset, title, rating AS old_rating,
        score, movie_id, side AS completed_by, ts,
        (epoch_us(arrived_at) - epoch_us(met_arrived_at)) // 1000000 AS wait_seconds
    FROM pairs"""

WITHHELD_MOVIES_SQL = f"""
    {PAIRING_CTE}
    SELECT movie_key, title, score, side, partition_no, log_offset, ts,
        EXISTS (SELECT 1 FROM pairs q WHERE q.room = p.room AND q.n > p.n AND q.score > 50) AS passed_later
    FROM pairs p WHERE score <= 50"""

WAITING_RECORDS_SQL = f"""
    {PAIRING_CTE}
    SELECT movie_key, side, partition_no, log_offset, title, rating, movie_id, score, ts, arrived_at FROM waiting"""

SUPERSEDED_RECORDS_SQL = f"""
    {PAIRING_CTE}
    SELECT movie_key, side, met_partition AS partition_no, met_offset AS log_offset, met_title AS title,
        met_score AS score, o.partition_no AS by_partition, o.log_offset AS by_offset, arrived_at AS replaced_at,
        if(side = 'movie', o.title = met_title, o.score = met_score) AS same_value
    FROM outcomes o WHERE effect = 'replaces'"""

TOMBSTONE_OUTCOMES_SQL = f"""
    {PAIRING_CTE}
    SELECT side, partition_no, log_offset, movie_key, if(effect = 'cancels', 'cancelled', effect) AS outcome,
        met_partition, met_offset
    FROM outcomes WHERE is_tombstone
    UNION ALL
    SELECT side, partition_no, log_offset, movie_key, 'null_key', NULL, NULL
    FROM records WHERE is_tombstone AND movie_key IS NULL"""

STRICT_HALT_POINTS_SQL = f"""
    {PAIRING_CTE},
    logs AS (
        SELECT r.*, coalesce(o.effect = 'rejected', false) AS fatal,
            row_number() OVER (
                PARTITION BY partition_no ORDER BY r.arrived_at DESC, side DESC, log_offset DESC) AS place
        FROM records r LEFT JOIN outcomes o USING (side, partition_no, log_offset)
    )
    SELECT partition_no, side, log_offset, movie_key, arrived_at,
        count(*) OVER (PARTITION BY partition_no) AS fatal_count, place - 1 AS blocked
    FROM logs WHERE fatal QUALIFY place = max(place) OVER (PARTITION BY partition_no)"""

RECORD_FATES_SQL = f"""
    {PAIRING_CTE}
    SELECT side, partition_no, log_offset, movie_key, if(movie_key IS NULL, 'null_key', 'tombstone') AS fate,
        arrived_at AS settled_at
    FROM records WHERE movie_key IS NULL OR is_tombstone
    UNION ALL
    SELECT side, partition_no, log_offset, movie_key, if(score > 50, 'published', 'withheld'), arrived_at FROM pairs
    UNION ALL
    SELECT side, partition_no, log_offset, movie_key,
        CASE ended_by
            WHEN 'completes' THEN if(pair_score > 50, 'published', 'withheld')
            WHEN 'replaces' THEN 'superseded'
            WHEN 'cancels' THEN 'cancelled'
            ELSE 'waiting'
        END,
        ended_at
    FROM waits"""

KEY_LEDGER_SQL = f"""
    {PAIRING_CTE}
    SELECT movie_key, count(*) FILTER (side = 'movie') AS movies, count(*) FILTER (side = 'rating') AS ratings,
        count(*) FILTER (is_tombstone) AS tombstones, count(*) FILTER (effect = 'completes') AS pairs,
        count(*) FILTER (effect = 'completes' AND coalesce(score, met_score) > 50) AS published,
        count(*) FILTER (effect = 'replaces') AS superseded, count(*) FILTER (effect = 'cancels') AS cancelled,
        waiting_side
    FROM outcomes LEFT JOIN (SELECT movie_key, side AS waiting_side FROM waiting) USING (movie_key)
    GROUP BY movie_key, waiting_side"""
