WITH winners AS (
    SELECT *, [description, category, list_price::VARCHAR] AS details
    FROM product_catalog
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY stock_code, valid_from)
), starts AS (
    SELECT * FROM winners
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY stock_code ORDER BY valid_from)
)
SELECT stock_code, (row_number() OVER dated)::INT AS version_no, entry_id, description, category,
       list_price, valid_from, lead(valid_from) OVER dated AS valid_to, valid_to IS NULL AS is_latest
FROM starts
WINDOW dated AS (PARTITION BY stock_code ORDER BY valid_from)
