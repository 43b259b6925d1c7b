-- uses: market_transitions
SELECT *
FROM market_transitions
WHERE price < 1000000 AND sqft_mla BETWEEN 450 AND 4000 AND prop_type IN ('Single Family', 'Condominium')
