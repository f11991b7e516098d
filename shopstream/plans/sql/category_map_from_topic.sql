-- category_map_from_topic: the job's result stated in SQL over the feed's tables, for tests.
WITH keyed AS (
    SELECT decode(key) AS productid, "partition", "offset", "timestamp",
           CASE WHEN value IS NULL THEN NULL
                WHEN length(decode(value)) >= 2 AND starts_with(decode(value), '"') AND ends_with(decode(value), '"')
                THEN substring(decode(value), 2, length(decode(value)) - 2)
                ELSE decode(value) END AS categoryid
    FROM topic_records
    WHERE topic = 'product-category-map' AND key IS NOT NULL
),
spread AS (
    SELECT productid, count(DISTINCT "partition") AS partitions FROM keyed GROUP BY productid
),
ranked AS (
    SELECT k.*, row_number() OVER (
        PARTITION BY k.productid
        ORDER BY CASE WHEN s.partitions = 1 THEN k."offset" END DESC NULLS LAST,
                 k."timestamp" DESC, k."partition" DESC, k."offset" DESC) AS rn
    FROM keyed k JOIN spread s ON k.productid = s.productid
)
SELECT productid, categoryid, "offset" FROM ranked WHERE rn = 1 AND categoryid IS NOT NULL
