-- uses: raw_rows
SELECT unitprice, count(*) AS row_count
FROM raw_rows
WHERE unitprice <= 0
GROUP BY unitprice
ORDER BY row_count DESC, unitprice
