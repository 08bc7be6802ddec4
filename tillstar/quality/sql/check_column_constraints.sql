-- uses: raw_rows
WITH offenders AS (
    SELECT list(row_id) FILTER (invoiceno IS NULL) AS "required:invoiceno",
           list(row_id) FILTER (stockcode IS NULL) AS "required:stockcode",
           list(row_id) FILTER (quantity IS NULL) AS "required:quantity",
           list(row_id) FILTER (invoicedate IS NULL) AS "required:invoicedate",
           list(row_id) FILTER (unitprice IS NULL) AS "required:unitprice",
           list(row_id) FILTER (country IS NULL) AS "required:country",
           list(row_id) FILTER (length(invoiceno) > 20) AS "too_long:invoiceno",
           list(row_id) FILTER (length(stockcode) > 20) AS "too_long:stockcode",
           list(row_id) FILTER (length(description) > 255) AS "too_long:description",
           list(row_id) FILTER (length(country) > 100) AS "too_long:country",
           list(row_id) FILTER (abs(unitprice) >= 1e8) AS "overflow:unitprice",
           list(row_id) FILTER (price4 * quantity IS NOT NULL AND revenue IS NULL)
               AS "overflow:total_revenue"
    FROM raw_rows
    WHERE NOT removed
)
SELECT split_part(label, ':', 1) AS rule, split_part(label, ':', 2) AS column_name,
       coalesce(len(row_ids), 0) AS violations, list_min(row_ids) AS first_row_id
FROM offenders UNPIVOT INCLUDE NULLS (row_ids FOR label IN (COLUMNS(*)))
