SELECT * FROM product_catalog
QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY valid_from DESC, entry_id DESC) = 1
