-- top_viewed_per_category: the job's result stated in SQL over the feed's tables, for tests.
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
)
SELECT category_name, productid, view_count, rank::INTEGER AS rank
FROM (
    SELECT m.categoryid AS category_name, v.productid, v.view_count,
           row_number() OVER (PARTITION BY m.categoryid ORDER BY v.view_count DESC, v.productid ASC) AS rank
    FROM vp v JOIN cmap m ON v.productid = m.productid
)
WHERE rank <= 10
