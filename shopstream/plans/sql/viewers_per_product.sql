-- viewers_per_product: the job's result stated in SQL over the feed's tables, for tests.
WITH pairs AS (
    SELECT DISTINCT properties.productid AS productid, userid FROM product_views
),
vp AS (
    SELECT productid, count(*)::BIGINT AS view_count FROM pairs GROUP BY productid
)
SELECT productid, view_count FROM vp
