SELECT id AS row_id, invoice_no AS invoiceno, stock_code AS stockcode, description, quantity,
       invoice_date AS invoicedate, unit_price::DOUBLE AS unitprice, customer_id AS customerid,
       country
FROM oltp_transactions
