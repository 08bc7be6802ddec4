-- uses: lines
SELECT family, count(row_id) AS line_count, count(DISTINCT stock_code) AS distinct_codes,
       count(DISTINCT customer_id) AS unique_customers
FROM (VALUES ('DCGS', 'DCGS'), ('gift', 'gift'), ('all', 'DCGS'), ('all', 'gift'))
     AS families(family, prefix)
LEFT JOIN lines ON left(stock_code, 4) = prefix
GROUP BY family
