-- product_conversion_all: the job's result stated in SQL over the feed's tables, for tests.
WITH pairs AS (
    SELECT DISTINCT properties.productid AS productid, userid FROM product_views
),
vp AS (
    SELECT productid, count(*)::BIGINT AS view_count FROM pairs GROUP BY productid
),
items AS (
    SELECT userid, unnest(lineitems) AS item FROM order_events
),
lines AS (
    SELECT userid, item.productid AS productid, coalesce(item.quantity, 0) AS quantity
    FROM items
    WHERE userid IS NOT NULL AND item.productid IS NOT NULL
),
totals AS (
    SELECT productid, sum(quantity)::BIGINT AS quantity FROM lines GROUP BY productid
)
SELECT v.productid, v.view_count, t.quantity AS order_count,
       t.quantity::DOUBLE / v.view_count AS conversion_rate
FROM vp v JOIN totals t ON v.productid = t.productid
