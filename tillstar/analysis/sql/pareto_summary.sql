-- uses: product_standings, pareto_top_products
SELECT count(*) AS products,
       count(*) FILTER (total <> 0 AND 5 * cumulative * sign(total) <= 4 * abs(total)) AS core_products,
       100 * core_products / nullif(products, 0) AS core_pct,
       coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS total_revenue,
       (SELECT coalesce(sum(revenue), 0) FROM pareto_top_products)::DECIMAL(22, 2) AS top50_revenue
FROM product_standings
