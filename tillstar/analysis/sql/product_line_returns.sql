-- uses: product_units
SELECT regexp_extract(stock_code, '^[0-9]+') AS code_stem, count(*) AS variants,
       sum(p.units_sold)::BIGINT AS units_sold, sum(p.units_returned)::BIGINT AS units_returned,
       100 * sum(p.units_returned) / sum(p.units_sold) AS return_rate_pct,
       min(100 * p.units_returned / p.units_sold) AS min_rate_pct
FROM product_units p
WHERE code_stem <> ''
GROUP BY code_stem
HAVING count(*) >= 2 AND sum(p.units_returned) > 0
