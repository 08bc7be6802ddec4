-- uses: lines
SELECT row_number() OVER (ORDER BY min(row_id))::INT AS geography_key, country,
       NULL::VARCHAR AS region, NULL::VARCHAR AS iso_code
FROM lines
GROUP BY country
