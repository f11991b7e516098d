-- distinct_view_pairs: the job's result stated in SQL over the feed's tables, for tests.
SELECT DISTINCT properties.productid AS productid, userid FROM product_views
