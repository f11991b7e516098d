-- late_drop_files: the job's result stated in SQL over the feed's tables, for tests.
WITH files AS (
    SELECT drop_file, min(dropped_at) AS dropped_at, count(*)::BIGINT AS rows, 'view' AS record_type
    FROM product_views GROUP BY drop_file
    UNION ALL
    SELECT drop_file, min(dropped_at) AS dropped_at, count(*)::BIGINT AS rows, 'order' AS record_type
    FROM order_events GROUP BY drop_file
),
timed AS (
    SELECT *, strptime(regexp_extract(drop_file, '_(\d{8}_\d{6})\.[^./]+$', 1), '%Y%m%d_%H%M%S') AS written_at
    FROM files
)
SELECT drop_file, record_type, written_at, dropped_at,
       (epoch(dropped_at)::BIGINT - epoch(written_at)::BIGINT) AS delay_seconds, rows
FROM timed
WHERE epoch(dropped_at)::BIGINT - epoch(written_at)::BIGINT > 3600
