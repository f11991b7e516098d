-- resent_events: the job's result stated in SQL over the feed's tables, for tests.
WITH copies AS (
    SELECT 'view' AS record_type, messageid, count(*)::BIGINT AS copies, count(DISTINCT drop_file)::BIGINT AS files,
           min(dropped_at) AS first_dropped_at, max(dropped_at) AS last_dropped_at
    FROM product_views WHERE messageid IS NOT NULL GROUP BY messageid
    UNION ALL
    SELECT 'order' AS record_type, messageid, count(*)::BIGINT, count(DISTINCT drop_file)::BIGINT,
           min(dropped_at), max(dropped_at)
    FROM order_events WHERE messageid IS NOT NULL GROUP BY messageid
)
SELECT record_type, messageid, copies, files, first_dropped_at, last_dropped_at FROM copies WHERE files > 1
