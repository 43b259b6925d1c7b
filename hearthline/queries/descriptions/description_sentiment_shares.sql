-- uses: description_sentiment_counts
WITH versions AS (
    SELECT min(row_no) AS row_no, pid, price,
           len(regexp_extract_all(description, '[^\t-\r\x{85}\pZ]+'))::INTEGER AS words
    FROM described_homes
    GROUP BY ALL
), parcels AS (
    SELECT pid, map_from_entries(list((sentiment, sent_words))) AS n FROM description_sentiment_counts GROUP BY pid
)
SELECT v.*, coalesce(n['positive'], 0) / words AS positive, coalesce(n['negative'], 0) / words AS negative,
       coalesce(n['joy'], 0) / words AS joy, coalesce(n['sadness'], 0) / words AS sadness,
       coalesce(n['anger'], 0) / words AS anger, coalesce(n['fear'], 0) / words AS fear,
       coalesce(n['trust'], 0) / words AS trust, coalesce(n['surprise'], 0) / words AS surprise,
       coalesce(n['disgust'], 0) / words AS disgust, coalesce(n['anticipation'], 0) / words AS anticipation,
       coalesce(n['filler'], 0) / words AS filler
FROM versions v JOIN parcels p ON v.pid IS NOT DISTINCT FROM p.pid
WHERE words > 0
