-- order_lines_flat: the job's result stated in SQL over the feed's tables, for tests.
WITH flat AS (
    SELECT orderid, messageid, userid,
           generate_subscripts(lineitems, 1) AS line_pos,
           unnest(lineitems) AS item
    FROM order_events
)
SELECT orderid, messageid, userid, line_pos::INTEGER AS line_pos,
       item.productid AS productid, item.quantity AS quantity
FROM flat
