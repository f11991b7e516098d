-- unmapped_products: the job's result stated in SQL over the feed's tables, for tests.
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
viewed AS (
    SELECT properties.productid AS productid, count(*)::BIGINT AS view_rows
    FROM product_views WHERE properties.productid IS NOT NULL GROUP BY 1
),
bought AS (
    SELECT productid, count(*)::BIGINT AS order_lines, sum(quantity)::BIGINT AS quantity
    FROM lines GROUP BY productid
),
ids AS (SELECT productid FROM viewed UNION SELECT productid FROM bought)
SELECT i.productid,
       coalesce(v.view_rows, 0)::BIGINT AS view_rows,
       coalesce(b.order_lines, 0)::BIGINT AS order_lines,
       coalesce(b.quantity, 0)::BIGINT AS quantity
FROM ids i
LEFT JOIN viewed v ON i.productid = v.productid
LEFT JOIN bought b ON i.productid = b.productid
WHERE i.productid NOT IN (SELECT productid FROM cmap)
