-- uses: lines, operational_lines
SELECT origin, origin_id, invoice_no, full_date, stock_code, customer_id,
       CASE WHEN customer_id = 'UNKNOWN' THEN 'unknown'
            WHEN avg(quantity) FILTER (is_return = 0) OVER (PARTITION BY customer_id) > 100
            THEN 'B2B' ELSE 'B2C' END AS segment,
       country, quantity, revenue::DECIMAL(12, 2) AS total_revenue, is_return
FROM (SELECT 'oltp' AS origin, id AS origin_id, * FROM operational_lines
      UNION ALL BY NAME
      SELECT 'sheet' AS origin, row_id AS origin_id, *
      FROM lines ANTI JOIN operational_lines USING (invoice_no))
