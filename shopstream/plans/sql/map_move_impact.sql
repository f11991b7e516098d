-- map_move_impact: the job's result stated in SQL over the feed's tables, for tests.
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
    SELECT userid, dropped_at, unnest(lineitems) AS item FROM order_events
),
lines AS (
    SELECT userid, dropped_at, item.productid AS productid, coalesce(item.quantity, 0)::BIGINT AS quantity
    FROM items
    WHERE userid IS NOT NULL AND item.productid IS NOT NULL
),
reported AS (
    SELECT 'top_viewed' AS report, productid,
           row_number() OVER (ORDER BY count(*) DESC, productid ASC NULLS FIRST) AS rank
    FROM (SELECT DISTINCT properties.productid AS productid, userid FROM product_views)
    GROUP BY productid QUALIFY rank <= 10
    UNION ALL
    SELECT 'top_bought', productid, row_number() OVER (ORDER BY sum(quantity) DESC, productid) AS rank
    FROM lines GROUP BY productid QUALIFY rank <= 10
),
files AS (
    SELECT DISTINCT drop_file FROM map_lines
),
without AS (
    SELECT f.drop_file, e.productid, arg_max(e.categoryid, (e.dropped_at, e.drop_file, e.categoryid)) AS categoryid
    FROM files f JOIN map_entries e ON e.drop_file <> f.drop_file
    GROUP BY ALL
)
SELECT f.drop_file, r.report, r.productid, r.rank::INTEGER AS rank,
       m.categoryid AS category_name, w.categoryid AS category_without
FROM reported r
JOIN cmap m ON m.productid = r.productid
CROSS JOIN files f
LEFT JOIN without w ON w.drop_file = f.drop_file AND w.productid = r.productid
WHERE w.categoryid IS DISTINCT FROM m.categoryid
