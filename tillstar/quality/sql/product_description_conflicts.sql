-- uses: lines, build_dim_product
WITH usual AS (
    SELECT stock_code, description AS usual_description, count(*) AS usual_lines,
           count(*) OVER (PARTITION BY stock_code) AS variants
    FROM lines
    WHERE description IS NOT NULL
    GROUP BY stock_code, description
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, description) = 1
)
SELECT stock_code, description, usual_description, usual_lines, variants
FROM build_dim_product JOIN usual USING (stock_code)
WHERE description <> usual_description
