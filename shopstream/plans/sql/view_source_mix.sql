-- view_source_mix: the job's result stated in SQL over the feed's tables, for tests.
SELECT properties.productid AS productid, context.source AS source,
       count(*)::BIGINT AS views, count(DISTINCT userid)::BIGINT AS viewers
FROM product_views
GROUP BY 1, 2
