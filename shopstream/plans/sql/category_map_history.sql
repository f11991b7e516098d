-- category_map_history: the job's result stated in SQL over the feed's tables, for tests.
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
file_entries AS (
    SELECT drop_file, productid, max(dropped_at) AS dropped_at, max(categoryid) AS categoryid
    FROM map_entries GROUP BY drop_file, productid
),
history AS (
    SELECT *, lag(categoryid) OVER (PARTITION BY productid ORDER BY dropped_at, drop_file) AS previous_category
    FROM file_entries
)
SELECT drop_file, productid, dropped_at, previous_category, categoryid
FROM history
WHERE previous_category IS NULL OR previous_category <> categoryid
