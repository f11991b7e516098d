-- publish_category_map_topic: the job's result stated in SQL over the feed's tables, for tests.
WITH fields AS (
    SELECT drop_file, line_no, dropped_at, string_split(line, ',') AS f
    FROM map_lines
    WHERE line <> 'productid,categoryid' AND line <> ''
),
good AS (
    SELECT drop_file, line_no, dropped_at, f[1] AS productid, f[2] AS categoryid
    FROM fields
    WHERE len(f) >= 2 AND f[1] <> '' AND f[2] <> ''
)
SELECT (row_number() OVER (ORDER BY dropped_at, drop_file, line_no) - 1)::BIGINT AS position,
       encode(productid) AS key, encode(categoryid) AS value
FROM good
