-- uses: raw_rows
SELECT coalesce(left(invoiceno, 1), '') AS prefix, count(*) AS row_count,
       count(*) FILTER (quantity < 0 AND NOT cancelled) AS unexplained_rows,
       count(DISTINCT unitprice) FILTER (quantity < 0 AND NOT cancelled) AS unexplained_prices
FROM raw_rows
GROUP BY prefix
