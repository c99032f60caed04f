-- with: pr_curated
SELECT * FROM pr_curated
