-- basket_sizes: the job's result stated in SQL over the feed's tables, for tests.
WITH items AS (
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
SELECT userid, count(*)::BIGINT AS item_count,
       count(DISTINCT productid)::BIGINT AS product_count,
       sum(quantity)::BIGINT AS units
FROM lines GROUP BY userid
