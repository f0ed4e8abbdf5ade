"""DuckDB SQL equivalents of the jobs in ``reelgate.plans.health``."""

import string

from reelgate.plans.pairing_sql import PAIRING_CTE, RECORDS_CTE

PARTITION_HEALTH_SQL = f"""
    WITH {RECORDS_CTE},
    logs AS (
        SELECT *, max(ts) OVER (PARTITION BY side, partition_no ORDER BY log_offset) AS newest,
            count(movie_key) OVER (PARTITION BY side, partition_no, movie_key) AS key_records
        FROM records
    )
    SELECT side, partition_no, landed - count(*) AS repeats, count(*) AS records, min(log_offset) AS first_offset,
        max(log_offset) AS last_offset, count(*) FILTER (ts < newest) AS out_of_order,
        count(DISTINCT movie_key) AS key_count, first(movie_key ORDER BY key_records DESC, movie_key) AS top_key,
        max(key_records) AS top_key_records
    FROM logs JOIN (SELECT side, partition_no, count(*) AS landed FROM all_rows GROUP BY ALL) USING (side, partition_no)
    GROUP BY side, partition_no, landed"""

NEAR_MISS_KEYS_SQL = f"""
    {PAIRING_CTE},
    folded AS (
        SELECT *, translate(trim(movie_key, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS plain
        FROM waiting
    )
    SELECT m.movie_key, r.movie_key AS rating_key, m.title, r.score
    FROM folded m JOIN folded r USING (plain) WHERE m.side = 'movie' AND r.side = 'rating'"""

ALIAS_GROUPS_SQL = """
    WITH RECURSIVE links AS (
        SELECT movie_key AS a, movie_id AS b FROM rating_records
        WHERE score IS NOT NULL AND movie_key != '' AND movie_id != '' AND movie_key != movie_id
    ),
    edges AS MATERIALIZED (SELECT a, b FROM links UNION SELECT b, a FROM links),
    reach(member_id, reached) AS (
        SELECT a, a FROM edges UNION SELECT member_id, b FROM reach JOIN edges ON a = reached
    )
    SELECT member_id, min(reached) AS group_id, count(*) AS group_size,
        EXISTS (SELECT 1 FROM movie_records WHERE movie_key = member_id AND title IS NOT NULL) AS has_movie
    FROM reach GROUP BY member_id"""
