-- Each level holds one row per frequent set and basket that contains it.
-- uses: sales
WITH held AS (
    SELECT DISTINCT invoice_no, stock_code FROM sales WHERE NOT internal
), singles AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code) AS baskets,
           baskets / (SELECT count(DISTINCT invoice_no) FROM held) AS share
    FROM held
    QUALIFY baskets >= 20
), pairs AS (
    SELECT invoice_no, [a.stock_code, b.stock_code] AS codes, a.share * b.share AS chance,
           count(*) OVER (PARTITION BY a.stock_code, b.stock_code) AS n
    FROM singles a JOIN singles b USING (invoice_no)
    WHERE a.stock_code < b.stock_code
    QUALIFY n >= 20
), triples AS (
    FROM (SELECT invoice_no, list_append(p.codes, stock_code) AS codes, p.chance * share AS chance,
                 count(*) OVER (PARTITION BY p.codes, stock_code) AS n
          FROM pairs p JOIN singles USING (invoice_no) WHERE stock_code > p.codes[2])
    WHERE n >= 20
), quadruples AS (
    FROM (SELECT invoice_no, list_append(t.codes, stock_code) AS codes, t.chance * share AS chance,
                 count(*) OVER (PARTITION BY t.codes, stock_code) AS n
          FROM triples t JOIN singles USING (invoice_no) WHERE stock_code > t.codes[3])
    WHERE n >= 20
)
SELECT codes AS stock_codes, len(codes)::INT AS set_size, count(*) AS baskets,
       count(*) / (SELECT count(DISTINCT invoice_no) FROM held) / min(chance) AS lift
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples)
GROUP BY codes
