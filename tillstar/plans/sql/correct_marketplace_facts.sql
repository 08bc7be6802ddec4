-- uses: upsert_marketplace_lines, feed_lines
SELECT m.invoice_no, m.line_no, m.revision, m.event_id,
       CASE WHEN f.event_id IS NOT NULL THEN 'fact'
            WHEN m.unit_price <= 0 AND m.invoice_no NOT LIKE 'C%' THEN 'removed'
            ELSE 'quarantine' END AS status,
       f.full_date, f.stock_code,
       if(status = 'fact', coalesce(nullif(nullif(f.customer_id, ''), '0'), 'UNKNOWN'), NULL)
           AS customer_id,
       f.country, f.ship_region AS region, f.quantity, f.unit_price,
       f.revenue::DECIMAL(12, 2) AS total_revenue, f.is_return
FROM upsert_marketplace_lines m LEFT JOIN feed_lines f ON f.event_id = m.event_id
