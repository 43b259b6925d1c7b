SELECT DISTINCT ON (address) * FROM geocodes WHERE address IS NOT NULL ORDER BY address, row_no
