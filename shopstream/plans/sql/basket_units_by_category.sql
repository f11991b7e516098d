-- basket_units_by_category: the job's result stated in SQL over the feed's tables, for tests.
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
)
SELECT m.categoryid AS category_name,
       coalesce(sum(l.quantity), 0)::BIGINT AS units,
       count(DISTINCT l.userid) AS buyer_count
FROM cmap m LEFT JOIN lines l ON m.productid = l.productid
GROUP BY m.categoryid
