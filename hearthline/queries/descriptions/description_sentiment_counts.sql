-- uses: described_homes
WITH tokens AS (
    SELECT pid, unnest(regexp_extract_all(lower(description), '[\pL\pN]+')) AS word
    FROM (SELECT * FROM described_homes QUALIFY row_no = min(row_no) OVER (PARTITION BY pid))
    WHERE length(description) > 20
)
SELECT pid, coalesce(sentiment, 'filler') AS sentiment, count(*) AS sent_words
FROM tokens LEFT JOIN (SELECT DISTINCT * FROM sentiment_lexicon) USING (word)
GROUP BY ALL
