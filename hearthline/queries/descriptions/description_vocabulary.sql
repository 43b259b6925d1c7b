-- uses: first_properties
WITH tokens AS (
    SELECT prop_id, unnest(regexp_extract_all(lower(description), '[\pL\pN]+')) AS word
    FROM first_properties
    WHERE length(description) > 20
)
SELECT word, count(*) AS n_uses, count(DISTINCT prop_id) AS n_listings,
       (SELECT coalesce(string_agg(DISTINCT sentiment, ',' ORDER BY sentiment), 'filler')
        FROM sentiment_lexicon l WHERE l.word = tokens.word) AS sentiments
FROM tokens
GROUP BY word
