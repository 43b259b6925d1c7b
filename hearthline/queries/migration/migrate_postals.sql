SELECT postal_code[1:3] || ' ' || postal_code[4:6] AS postal_code, place_name, 'NS' AS province, fsa_province,
       latitude AS lat, longitude AS lon
FROM postal_codes
WHERE fsa_province = 12
