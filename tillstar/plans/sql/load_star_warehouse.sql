-- uses: raw_rows, lines, export_warehouse_database
FROM export_warehouse_database
UNION ALL SELECT 'removed', count(*), NULL FROM raw_rows WHERE removed
UNION ALL SELECT 'quarantine', count(*), NULL FROM raw_rows ANTI JOIN lines USING (row_id)
          WHERE NOT removed
