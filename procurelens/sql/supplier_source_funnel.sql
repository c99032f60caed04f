-- with: aliases_clean, tagged_names
WITH pairs AS (SELECT DISTINCT ORG_NAME, ORG_NAME_VARIATION FROM aliases_clean),
named AS (
  SELECT coalesce(a.ORG_NAME, n.raw_name) AS supplier, sourcing_rows, po_rows, pr_rows, 0 AS spend_rows
  FROM name_counts n LEFT JOIN pairs a ON a.ORG_NAME_VARIATION = n.raw_name
  UNION ALL SELECT raw_name, 0, 0, 0, spend_rows FROM name_counts)
SELECT supplier, sum(sourcing_rows) AS sourcing_rows, sum(po_rows) AS po_rows, sum(pr_rows) AS pr_rows,
       sum(spend_rows) AS spend_rows
FROM named WHERE sourcing_rows + po_rows + pr_rows + spend_rows > 0
GROUP BY 1
