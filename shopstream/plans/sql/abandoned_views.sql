WITH bought AS (
    SELECT userid, event_time, unnest(lineitems).productid AS productid FROM timed_events WHERE event = 'order_completed'
)
SELECT seq, userid, productid, source, event_time AS viewed_at
FROM timed_events v
WHERE event = 'product_view' AND userid IS NOT NULL AND productid IS NOT NULL
    AND event_time + INTERVAL 24 HOUR <= (SELECT max(event_time) FROM timed_events)
    AND NOT EXISTS (
        SELECT 1 FROM bought b
        WHERE b.userid = v.userid AND b.productid = v.productid
            AND b.event_time BETWEEN v.event_time AND v.event_time + INTERVAL 24 HOUR
    )
