-- word_count_space: the job's result stated in SQL over the feed's tables, for tests.
WITH tokens AS (
    SELECT unnest(regexp_split_to_array(text, '[ \r\n]+')) AS word FROM documents
)
SELECT word, count(*)::BIGINT AS count FROM tokens WHERE word <> '' GROUP BY word
