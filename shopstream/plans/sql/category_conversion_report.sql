-- category_conversion_report: the job's result stated in SQL over the feed's tables, for tests.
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
pairs AS (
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
SELECT m.categoryid AS category_name,
       coalesce(sum(v.view_count), 0)::BIGINT AS view_count,
       coalesce(sum(t.quantity), 0)::BIGINT AS order_count,
       CASE WHEN coalesce(sum(v.view_count), 0) = 0 THEN NULL
            ELSE coalesce(sum(t.quantity), 0)::DOUBLE / sum(v.view_count) END AS conversion_rate
FROM cmap m
LEFT JOIN vp v ON m.productid = v.productid
LEFT JOIN totals t ON m.productid = t.productid
GROUP BY m.categoryid
