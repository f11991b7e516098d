WITH numbered AS (SELECT row_number() OVER () AS o, lineitems FROM order_events),
items AS (SELECT DISTINCT o, unnest(lineitems).productid AS p FROM numbered),
held AS (SELECT o, p FROM items WHERE p IS NOT NULL),
sold AS (SELECT p, count(*) AS orders FROM held GROUP BY p),
pairs AS (
    SELECT a.p, b.p AS q, count(*) AS together FROM held a JOIN held b ON a.o = b.o AND a.p <> b.p GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY p ORDER BY together DESC, q) AS rank FROM pairs)
SELECT r.p AS productid, r.q AS related_productid, r.rank::INT AS rank, together AS together_count,
    together::DOUBLE / a.orders AS confidence,
    (together::DOUBLE / a.orders) / (b.orders::DOUBLE / (SELECT count(DISTINCT o) FROM held)) AS lift
FROM ranked r JOIN sold a ON a.p = r.p JOIN sold b ON b.p = r.q
WHERE r.rank <= 10
