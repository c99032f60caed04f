-- with: pr_stacked
SELECT *, count(*) AS copies FROM pr_stacked GROUP BY ALL HAVING count(*) >= 2
