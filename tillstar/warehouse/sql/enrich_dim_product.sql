-- uses: build_dim_product, newest_catalog_entries
SELECT stock_code, p.description, coalesce(c.category, m.category) AS category,
       CASE WHEN c.category IS NOT NULL THEN 'catalog'
            WHEN m.category IS NOT NULL THEN 'marketplace' END AS category_source,
       list_price
FROM build_dim_product p
LEFT JOIN newest_catalog_entries c USING (stock_code)
LEFT JOIN (SELECT stock_code, arg_max(category, event_id) AS category
           FROM marketplace_lines WHERE category IS NOT NULL GROUP BY stock_code) m
     USING (stock_code)
