-- uses: sales
WITH RECURSIVE texts AS (
    SELECT stock_code, 'code ' || lower(trim(stock_code, ' ')) AS text FROM sales
    UNION SELECT stock_code, 'name ' || nullif(lower(trim(description, ' ')), '') FROM sales
), links AS (
    SELECT DISTINCT a.stock_code AS near, b.stock_code AS far FROM texts a JOIN texts b USING (text)
), reached(stock_code, other) AS (
    FROM links UNION SELECT stock_code, far FROM reached JOIN links ON near = other
)
SELECT stock_code, min(other) AS group_code, count(*) AS group_size,
       sum(revenue)::DECIMAL(22, 2) AS group_revenue
FROM reached
JOIN (SELECT stock_code AS other, sum(revenue) AS revenue FROM sales GROUP BY ALL) USING (other)
GROUP BY stock_code
