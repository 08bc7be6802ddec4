-- The lines of both sales channels.
-- uses: lines, feed_lines
SELECT 'uci' AS source, invoice_no, stock_code, quantity, full_date, revenue, country,
       NULL::VARCHAR AS region, is_return
FROM lines
UNION ALL
SELECT 'marketplace', invoice_no, stock_code, quantity, full_date, revenue, country, ship_region,
       is_return
FROM feed_lines
