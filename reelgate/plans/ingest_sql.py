"""DuckDB SQL equivalents of the jobs in ``reelgate.plans.ingest``."""

from reelgate.plans.pairing_sql import RECORDS_CTE

SCHEMA_USAGE_SQL = """
    WITH frames AS (
        SELECT DISTINCT *, ('0x' || hex(value_bytes)[3:10])::BIGINT AS unsigned_id
        FROM wire_records WHERE octet_length(value_bytes) >= 5 AND hex(value_bytes)[1:2] = '00'
    )
    SELECT topic, schema_id, record_name, count(*) AS records, sum(octet_length(value_bytes))::BIGINT AS total_bytes,
        min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
    FROM (SELECT *, unsigned_id - if(unsigned_id >= 2147483648, 4294967296, 0) AS schema_id FROM frames)
    LEFT JOIN registry_schemas USING (schema_id)
    GROUP BY ALL"""

DISTINCT_RECORDS_SQL = f"""
    WITH {RECORDS_CTE}
    SELECT side, partition_no, log_offset, movie_key, title, rating, movie_id, score, is_tombstone, ts, arrived_at,
        headers, arrival_day
    FROM records"""
