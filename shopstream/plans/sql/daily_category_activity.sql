-- daily_category_activity: the job's result stated in SQL over the feed's tables, for tests.
WITH map_fields AS (
    SELECT drop_file, dropped_at, string_split(line, ',') AS f
    FROM map_lines WHERE line <> 'productid,categoryid' AND line <> ''
),
map_entries AS (
    SELECT drop_file, dropped_at, f[1] AS productid, f[2] AS categoryid
    FROM map_fields WHERE len(f) >= 2 AND f[1] <> '' AND f[2] <> ''
),
cmap AS (
    SELECT productid, categoryid FROM map_entries
    QUALIFY row_number() OVER (PARTITION BY productid ORDER BY dropped_at DESC, drop_file DESC, categoryid DESC) = 1
),
day_views AS (
    SELECT CAST(timezone('UTC', v.dropped_at) AS DATE) AS day, m.categoryid AS category_name,
           count(*)::BIGINT AS views, count(DISTINCT v.userid)::BIGINT AS viewers
    FROM product_views v JOIN cmap m ON v.properties.productid = m.productid
    GROUP BY 1, 2
),
items AS (SELECT dropped_at, userid, unnest(lineitems) AS item FROM order_events),
day_orders AS (
    SELECT CAST(timezone('UTC', i.dropped_at) AS DATE) AS day, m.categoryid AS category_name,
           sum(coalesce(i.item.quantity, 0))::BIGINT AS units, count(DISTINCT i.userid)::BIGINT AS buyers
    FROM items i JOIN cmap m ON i.item.productid = m.productid
    WHERE i.userid IS NOT NULL AND i.item.productid IS NOT NULL
    GROUP BY 1, 2
)
SELECT coalesce(v.day, o.day) AS day, coalesce(v.category_name, o.category_name) AS category_name,
       coalesce(v.views, 0)::BIGINT AS views, coalesce(v.viewers, 0)::BIGINT AS viewers,
       coalesce(o.units, 0)::BIGINT AS units, coalesce(o.buyers, 0)::BIGINT AS buyers
FROM day_views v FULL OUTER JOIN day_orders o ON v.day = o.day AND v.category_name = o.category_name
