-- uses: build_dim_geography
SELECT geography_key, g.country, sales_region AS region, l.iso_code,
       lookup_id IS NOT NULL AS matched
FROM build_dim_geography g
LEFT JOIN country_lookup l
       ON lower(strip_accents(rtrim(g.country, ' '))) = lower(strip_accents(rtrim(l.country, ' ')))
QUALIFY row_number() OVER (PARTITION BY geography_key ORDER BY lookup_id DESC) = 1
