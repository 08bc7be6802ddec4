-- uses: sales
SELECT s.stock_code, count(list_price) AS listed_sales, count(*) - count(list_price) AS unlisted_sales,
       count(*) FILTER (price4 < list_price) AS below_list,
       sum(if(list_price IS NULL, 0, revenue))::DECIMAL(22, 2) AS actual_revenue,
       coalesce(sum(quantity * list_price::DECIMAL(24, 2)), 0)::DECIMAL(32, 2) AS list_revenue
FROM sales s
ASOF LEFT JOIN (
    FROM product_catalog
    QUALIFY row_number() OVER (PARTITION BY stock_code, valid_from ORDER BY entry_id DESC) = 1
) c ON c.stock_code = s.stock_code AND s.invoicedate >= c.valid_from
GROUP BY s.stock_code
