"""DuckDB reference queries for ``reelgate.plans.other_feeds``."""

VIEWS_WITH_PURCHASES_SQL = """
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT *,
            row_number() OVER (PARTITION BY user_id ORDER BY ts, event_type DESC, event_id, value NULLS FIRST) AS n
        FROM events WHERE event_type IN ('view', 'purchase') AND user_id IS NOT NULL AND ts IS NOT NULL
    ),
    walk(user_id, n, partner, waiting, waiting_type) AS (
        SELECT DISTINCT user_id, 0::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::VARCHAR FROM numbered
        UNION ALL
        SELECT user_id, n, if(opposite AND NOT void, waiting, NULL),
            if(void, if(opposite, waiting, NULL), if(opposite, NULL, n)),
            if(void, if(opposite, waiting_type, NULL), if(opposite, NULL, event_type))
        FROM (
            SELECT r.user_id, r.n, r.event_type, w.waiting, w.waiting_type,
                r.event_type = 'purchase' AND r.value IS NULL AS void,
                coalesce(w.waiting_type != r.event_type, false) AS opposite
            FROM walk w JOIN numbered r ON r.user_id = w.user_id AND r.n = w.n + 1
        )
    )
    SELECT w.user_id, if(r.event_type = 'view', r.event_id, p.event_id) AS view_id,
        if(r.event_type = 'view', p.event_id, r.event_id) AS purchase_id,
        if(r.event_type = 'view', p.value, r.value) AS value, r.ts
    FROM walk w
    JOIN numbered r ON r.user_id = w.user_id AND r.n = w.n
    JOIN numbered p ON p.user_id = w.user_id AND p.n = w.partner
    WHERE isfinite(if(r.event_type = 'view', p.value, r.value))
        AND floor(if(r.event_type = 'view', p.value, r.value)) > 50"""

ORDERS_WITH_LINES_SQL = """
    WITH candidates AS (
        SELECT *, row_number() OVER (
            PARTITION BY o_orderkey
            ORDER BY l_shipdate, l_linenumber NULLS FIRST, l_partkey NULLS FIRST, l_suppkey NULLS FIRST,
                l_extendedprice NULLS FIRST, l_quantity) AS n
        FROM orders JOIN lineitem ON l_orderkey = o_orderkey
        WHERE o_orderdate IS NOT NULL AND l_shipdate IS NOT NULL AND l_quantity IS NOT NULL
    )
    SELECT o_orderkey, o_orderpriority, l_linenumber, l_quantity, greatest(o_orderdate, l_shipdate) AS ts
    FROM candidates
    QUALIFY n = max(if(l_shipdate < o_orderdate, n, 1)) OVER (PARTITION BY o_orderkey)
        AND isfinite(l_quantity) AND floor(l_quantity) > 25"""
