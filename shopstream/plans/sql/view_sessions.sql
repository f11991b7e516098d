WITH views AS (SELECT * FROM timed_events WHERE event = 'product_view' AND userid IS NOT NULL),
marked AS (
    SELECT *, coalesce(event_time - lag(event_time) OVER (PARTITION BY userid ORDER BY event_time) > INTERVAL 30 MINUTE, true) AS opens
    FROM views
),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY userid ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS visit FROM marked),
visits AS (
    SELECT userid, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS view_count,
        count(DISTINCT productid) AS product_count
    FROM numbered GROUP BY userid, visit
)
SELECT *, EXISTS (
    SELECT 1 FROM timed_events o
    WHERE o.event = 'order_completed' AND o.userid = v.userid
        AND o.event_time BETWEEN v.started_at AND v.ended_at + INTERVAL 30 MINUTE
) AS ordered
FROM visits v
