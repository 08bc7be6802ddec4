-- uses: lines
SELECT table_name, member, min(member) OVER alike AS first_member, count(*) OVER alike AS group_size
FROM (SELECT 'dim_product' AS table_name, stock_code AS member FROM lines
      UNION SELECT 'dim_geography', country FROM lines)
WINDOW alike AS (PARTITION BY table_name, lower(strip_accents(rtrim(member, ' '))))
QUALIFY group_size > 1
