-- uses: raw_rows
WITH issues(issue, row_count, action) AS (
    SELECT 'null_customer', count(*), 'fill' FROM raw_rows WHERE customerid IS NULL
    UNION ALL SELECT 'null_description', count(*), 'fill' FROM raw_rows WHERE description IS NULL
    UNION ALL SELECT 'nonpositive_price', count(*), 'exclude' FROM raw_rows WHERE unitprice <= 0
    UNION ALL SELECT 'cancellation', count(*), 'flag' FROM raw_rows WHERE cancelled
    UNION ALL SELECT 'negative_quantity', count(*), 'review' FROM raw_rows WHERE quantity < 0
    UNION ALL SELECT 'stock_adjustment', count(*), 'exclude' FROM raw_rows
              WHERE quantity < 0 AND unitprice = 0 AND NOT cancelled
)
SELECT issue, row_count, 100 * row_count / nullif((SELECT count(*) FROM raw_rows), 0) AS row_pct,
       action
FROM issues
