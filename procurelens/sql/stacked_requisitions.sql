-- with: pr_stacked
SELECT * FROM pr_stacked
