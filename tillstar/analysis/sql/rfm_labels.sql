-- The label of each of the 125 combinations of scores.
SELECT cell // 25 + 1 AS r, cell // 5 % 5 + 1 AS f, cell % 5 + 1 AS m,
       CASE WHEN least(r, f, m) >= 4 THEN 'Champions'
            WHEN least(r, f, m) >= 3 THEN 'Loyal'
            WHEN r >= 4 AND f <= 2 THEN 'New Customer'
            WHEN r <= 2 AND least(f, m) >= 3 THEN 'At Risk'
            WHEN greatest(r, f, m) <= 2 THEN 'Lost'
            ELSE 'Potential' END AS label
FROM range(125) AS cells(cell)
