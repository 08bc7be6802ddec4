-- uses: lines
SELECT extreme, row_id, invoice_no, customer_id,
       coalesce(description, 'No description') AS description, quantity, unitprice,
       revenue AS total_revenue
FROM lines
JOIN (SELECT 'max' AS extreme, max(revenue) AS revenue FROM lines
      UNION ALL SELECT 'min', min(revenue) FROM lines) USING (revenue)
