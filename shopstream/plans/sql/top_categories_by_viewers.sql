-- top_categories_by_viewers: the job's result stated in SQL over the feed's tables, for tests.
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
)
SELECT category_name, user_count, rank::INTEGER AS rank
FROM (
    SELECT category_name, user_count,
           row_number() OVER (ORDER BY user_count DESC, category_name ASC) AS rank
    FROM (
        SELECT m.categoryid AS category_name, count(DISTINCT v.userid)::BIGINT AS user_count
        FROM product_views v JOIN cmap m ON v.properties.productid = m.productid
        GROUP BY m.categoryid
    )
)
WHERE rank <= 10
