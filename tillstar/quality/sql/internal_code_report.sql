-- uses: build_dim_product
SELECT stock_code, description, unit_price_ref,
       count(*) FILTER (is_internal = 1) OVER () AS internal_codes,
       count(*) FILTER (is_internal = 0) OVER () AS real_products
FROM build_dim_product
QUALIFY is_internal = 1
ORDER BY stock_code
