"""DuckDB SQL equivalents of the jobs in ``reelgate.plans.monitoring``."""

from reelgate.plans.pairing_sql import LAST_ARRIVAL_SQL, PAIRING_CTE, RECORDS_CTE

DAILY_COUNTS_SQL = f"""
    {PAIRING_CTE}
    SELECT r.arrival_day, side, count(*) AS records, count(*) FILTER (r.movie_key IS NULL) AS null_keys,
        count(*) FILTER (o.is_tombstone) AS tombstones, count(*) FILTER (effect = 'rejected') AS rejected,
        count(*) FILTER (effect = 'completes') AS pairs,
        count(*) FILTER (effect = 'completes' AND coalesce(o.score, met_score) > 50) AS published
    FROM records r LEFT JOIN outcomes o USING (side, partition_no, log_offset)
    GROUP BY ALL"""

HOURLY_PAIRS_SQL = f"""
    {PAIRING_CTE}
    SELECT timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour_start, count(*) AS pairs,
        count(*) FILTER (score > 50) AS published, published / count(*) AS pass_rate, avg(score) AS mean_score
    FROM pairs GROUP BY hour_start"""

OVERDUE_ALERTS_SQL = f"""
    {PAIRING_CTE}
    SELECT movie_key, side, partition_no, log_offset, arrived_at + INTERVAL 24 HOURS AS due_at
    FROM waits WHERE coalesce(ended_at, {LAST_ARRIVAL_SQL}) > due_at"""

CONSUMER_LAG_SQL = f"""
    WITH {RECORDS_CTE},
    positions AS (
        SELECT * FROM committed_offsets
        QUALIFY row_number() OVER (PARTITION BY group_name, topic, partition_no ORDER BY commit_id DESC) = 1
    ),
    per_group AS (
        SELECT unnest((SELECT list(DISTINCT group_name) FROM committed_offsets)) AS group_name,
            if(side = 'movie', 'MOVIES', 'RATINGS') AS topic, partition_no, log_offset, arrived_at
        FROM records
    )
    SELECT group_name, topic, partition_no, next_offset,
        count(*) FILTER (next_offset IS NULL OR log_offset >= next_offset) AS unread,
        min(arrived_at) FILTER (next_offset IS NULL OR log_offset >= next_offset) AS oldest_unread,
        coalesce((epoch_us(max(arrived_at)) - epoch_us(oldest_unread)) // 1000000, 0) AS lag_seconds
    FROM per_group LEFT JOIN positions USING (group_name, topic, partition_no)
    GROUP BY group_name, topic, partition_no, next_offset"""
