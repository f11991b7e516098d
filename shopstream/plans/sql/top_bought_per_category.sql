-- top_bought_per_category: the job's result stated in SQL over the feed's tables, for tests.
WITH map_fields AS (
    SELECT drop_file, dropped_at, line, string_split(line, ',') AS f
    FROM map_lines
    WHERE line <> 'productid,categoryid' AND line <> ''
),
map_entries AS (
    SELECT drop_file, dropped_at, f[1] AS productid, f[2] AS categoryid
    FROM map_fields
    WHERE len(f) >= 2 AND f[1] <> '' AND f[2] <> ''
),
cmap AS (
    SELECT productid, categoryid, drop_file
    FROM map_entries
    QUALIFY row_number() OVER (
        PARTITION BY productid ORDER BY dropped_at DESC, drop_file DESC, categoryid DESC) = 1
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
),
buyers AS (
    SELECT productid, count(DISTINCT userid)::BIGINT AS buyer_count FROM lines GROUP BY productid
)
SELECT category_name, productid, buyer_count, rank::INTEGER AS rank
FROM (
    SELECT m.categoryid AS category_name, b.productid, b.buyer_count,
           row_number() OVER (PARTITION BY m.categoryid ORDER BY b.buyer_count DESC, b.productid ASC) AS rank
    FROM buyers b JOIN cmap m ON b.productid = m.productid
)
WHERE rank <= 10
