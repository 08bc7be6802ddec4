-- uses: lines
SELECT row_number() OVER (ORDER BY unitprice DESC, row_id)::INT AS product_key, stock_code,
       coalesce(description, 'No description') AS description, NULL::VARCHAR AS category,
       round(price4, 2)::DECIMAL(10, 2) AS unit_price_ref, 'uci' AS source,
       internal::INT AS is_internal
FROM (SELECT * FROM lines
      QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY unitprice DESC, row_id) = 1)
