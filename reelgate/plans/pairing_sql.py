"""DuckDB reference implementation of pairing: a recursive CTE that processes one record per key per iteration.

It shares no code with the window-based or streaming implementations, so it serves as a test oracle for both.
"""

RECORDS_CTE = """
    all_rows AS (
        SELECT 'movie' AS side, title IS NULL AS is_tombstone, * FROM movie_records
        UNION ALL BY NAME
        SELECT 'rating' AS side, score IS NULL AS is_tombstone, * FROM rating_records
    ),
    records AS MATERIALIZED (
        SELECT DISTINCT *, CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_day,
            epoch_us(arrived_at) - epoch_us(ts) > 3600000000 AS is_late
        FROM all_rows
    )"""

LAST_ARRIVAL_SQL = "(SELECT max(arrived_at) FROM records)"
RATED_COLUMNS_SQL = (
    "movie_key, title, score AS rating, side, partition_no, log_offset, ts"
)


def build_pairing_cte(
    source: str = "records",
    *,
    clock: str = "arrived_at",
    keys: str = "movie_key",
    limit_hours: int | None = None,
    restored: str = "(SELECT * FROM records LIMIT 0)",
) -> str:
    """Build the WITH clause that defines ``records``, ``outcomes``, ``pairs`` and ``waiting``."""
    within_ttl = (
        "true"
        if limit_hours is None
        else f"epoch_us(r.{clock}) - w.since <= {limit_hours * 3600 * 10**6}"
    )
    return f"""
    WITH RECURSIVE {RECORDS_CTE},
    numbered AS MATERIALIZED (
        SELECT *, dense_rank() OVER (ORDER BY {keys}) AS room FROM (
            SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {clock}, side, partition_no, log_offset) AS n
            FROM {source} WHERE movie_key IS NOT NULL
            UNION ALL BY NAME
            SELECT movie_key, side, title, score, if(side = 'movie', -1, -2) AS n FROM {restored}
        )
    ),
    walk(room, n, own, other, movie_n, rating_n, since) AS (
        SELECT room, 0::BIGINT, NULL::BIGINT, NULL::BIGINT,
            max(n) FILTER (n = -1), max(n) FILTER (n = -2), 0::BIGINT
        FROM numbered GROUP BY room
        UNION ALL
        SELECT room, n, own, other,
            if(side = 'movie', own_after, other_after), if(side = 'movie', other_after, own_after), since
        FROM (
            SELECT r.room, r.n, r.side,
                if({within_ttl}, if(r.side = 'movie', w.movie_n, w.rating_n), NULL) AS found_own,
                if({within_ttl}, if(r.side = 'movie', w.rating_n, w.movie_n), NULL) AS found_other,
                if(NOT r.is_tombstone AND found_other IS NULL, r.n, NULL) AS own_after,
                if(r.is_tombstone, found_other, NULL) AS other_after,
                if(r.is_tombstone, w.since, epoch_us(r.{clock})) AS since
            FROM walk w JOIN numbered r ON r.room = w.room AND r.n = w.n + 1
        ) AS step(room, n, side, own, other, own_after, other_after, since)
    ),
    outcomes AS MATERIALIZED (
        SELECT r.*, m.n AS met_n, m.side AS met_side, m.partition_no AS met_partition, m.log_offset AS met_offset,
            m.title AS met_title, m.rating AS met_rating, m.movie_id AS met_movie_id, m.score AS met_score,
            m.arrived_at AS met_arrived_at,
            CASE
                WHEN r.is_tombstone AND w.own IS NOT NULL THEN 'cancels'
                WHEN r.is_tombstone THEN if(w.other IS NULL, 'no_effect', 'rejected')
                WHEN w.other IS NOT NULL THEN 'completes'
                ELSE if(w.own IS NULL, 'waits', 'replaces')
            END AS effect
        FROM walk w
        JOIN numbered r ON r.room = w.room AND r.n = w.n
        LEFT JOIN numbered m
            ON m.room = w.room AND m.n = if(r.is_tombstone, coalesce(w.own, w.other), coalesce(w.other, w.own))
    ),
    pairs AS (
        SELECT * REPLACE (
            if(side = 'movie', title, met_title) AS title, if(side = 'movie', rating, met_rating) AS rating,
            if(side = 'movie', met_score, score) AS score, if(side = 'movie', met_movie_id, movie_id) AS movie_id),
            if(side = 'movie', partition_no, met_partition) AS movie_partition,
            if(side = 'movie', log_offset, met_offset) AS movie_offset,
            if(side = 'movie', met_partition, partition_no) AS rating_partition,
            if(side = 'movie', met_offset, log_offset) AS rating_offset
        FROM outcomes WHERE effect = 'completes'
    ),
    waits AS (
        SELECT o.*, e.effect AS ended_by, e.arrived_at AS ended_at, e.arrival_day AS end_day,
            coalesce(o.score, e.score) AS pair_score
        FROM outcomes o LEFT JOIN outcomes e ON e.room = o.room AND e.met_n = o.n AND e.effect != 'rejected'
        WHERE o.effect IN ('waits', 'replaces')
    ),
    waiting AS (SELECT * FROM waits WHERE ended_by IS NULL)"""


PAIRING_CTE = build_pairing_cte()
