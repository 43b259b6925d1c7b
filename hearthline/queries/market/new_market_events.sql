-- uses: market_transitions
SELECT * FROM market_transitions WHERE datetime > TIMESTAMPTZ '2020-09-06 00:00:00+00'
