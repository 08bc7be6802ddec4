-- The numbers of files depend on the run.
-- uses: operational_lines
SELECT *, row_count AS rows_on_disk, NULL::BIGINT AS files_before, NULL::BIGINT AS files_after
FROM (SELECT unnest(['fact_sales', 'dim_date', 'dim_geography', 'dim_product', 'dim_customer'])
                 AS table_name,
             unnest([count(*), coalesce(max(full_date) - min(full_date) + 1, 0),
                     count(DISTINCT country), count(DISTINCT stock_code),
                     count(DISTINCT customer_id)]) AS row_count,
             unnest([coalesce(sum(revenue), 0)::DECIMAL(22, 2)]) AS net_revenue
      FROM operational_lines)
