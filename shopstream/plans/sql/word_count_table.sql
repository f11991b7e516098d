-- word_count_table: the job's result stated in SQL over the feed's tables, for tests.
WITH tokens AS (
    SELECT unnest(regexp_split_to_array(text, '[ \t\n\r\f]+')) AS word FROM documents
),
counts AS (
    SELECT word, count(*)::INTEGER AS count FROM tokens WHERE word <> '' GROUP BY word
)
SELECT word, count, row_number() OVER (ORDER BY count ASC, word ASC)::BIGINT AS rank FROM counts
