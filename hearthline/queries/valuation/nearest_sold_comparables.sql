-- uses: distances_to_sales
SELECT row_no, (row_number() OVER (PARTITION BY row_no ORDER BY distance, sold_row_no))::INTEGER AS neighbour_no,
       sold_row_no, distance, sold_per_sqft
FROM distances_to_sales
WHERE row_role = 'open'
QUALIFY neighbour_no <= 10
