WITH sheet AS (
    SELECT invoiceno AS invoice_no, stockcode AS stock_code, count(*) AS n, sum(quantity) AS units
    FROM invoice_lines
    WHERE invoicedate >= '2011-08-01' AND invoiceno IS NOT NULL AND stockcode IS NOT NULL
    GROUP BY ALL
), oltp AS (
    SELECT invoice_no, stock_code, count(*) AS n, sum(quantity) AS units
    FROM oltp_transactions
    WHERE invoice_date >= '2011-08-01'
    GROUP BY ALL
)
SELECT invoice_no, stock_code, coalesce(sheet.n, 0) AS sheet_rows, coalesce(oltp.n, 0) AS oltp_rows,
       coalesce(sheet.units, 0)::BIGINT AS sheet_units, coalesce(oltp.units, 0)::BIGINT AS oltp_units,
       CASE WHEN oltp_rows = 0 THEN 'only_sheet' WHEN sheet_rows = 0 THEN 'only_oltp'
            WHEN sheet_units <> oltp_units THEN 'units_differ' ELSE 'rows_differ' END AS status
FROM sheet FULL JOIN oltp USING (invoice_no, stock_code)
WHERE sheet_rows <> oltp_rows OR sheet_units <> oltp_units
