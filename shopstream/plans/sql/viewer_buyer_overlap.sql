-- viewer_buyer_overlap: the job's result stated in SQL over the feed's tables, for tests.
WITH viewed AS (
    SELECT DISTINCT properties.productid AS productid, userid FROM product_views
    WHERE properties.productid IS NOT NULL AND userid IS NOT NULL
),
items AS (SELECT userid, unnest(lineitems) AS item FROM order_events),
bought AS (
    SELECT DISTINCT item.productid AS productid, userid FROM items
    WHERE userid IS NOT NULL AND item.productid IS NOT NULL
),
users AS (
    SELECT coalesce(v.productid, b.productid) AS productid,
           (v.userid IS NOT NULL)::INT AS viewed, (b.userid IS NOT NULL)::INT AS bought
    FROM viewed v FULL OUTER JOIN bought b ON v.productid = b.productid AND v.userid = b.userid
)
SELECT productid, sum(viewed)::BIGINT AS viewers, sum(bought)::BIGINT AS buyers,
       sum(viewed * bought)::BIGINT AS viewers_who_bought,
       CASE WHEN sum(viewed) = 0 THEN NULL ELSE sum(viewed * bought)::DOUBLE / sum(viewed) END AS share_of_viewers
FROM users GROUP BY productid
