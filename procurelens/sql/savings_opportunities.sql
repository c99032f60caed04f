-- with: qualified
WITH bought AS (
  SELECT Client_ID, Subcategory, sum(coalesce(amount, 0)) AS total FROM qualified WHERE Subcategory <> '' GROUP BY ALL),
completed AS (
  SELECT DISTINCT ProjectID, Sub_Category, Addressable_Spend_USD FROM sourcing_projects
  WHERE Project_status = 'Completed'
    AND ProjectID IN (SELECT CAST(ProjectID AS VARCHAR) FROM sourcing_suppliers WHERE Award_status = 1)),
base AS (SELECT Sub_Category, sum(coalesce(Addressable_Spend_USD, 0)) AS addressable FROM completed GROUP BY ALL),
saved AS (
  SELECT Sub_Category, sum(coalesce(Project_savings_USD, 0)) AS savings
  FROM (SELECT DISTINCT ProjectID, Sub_Category FROM completed) c
  JOIN (SELECT DISTINCT * FROM sourcing_suppliers WHERE Award_status = 1) s ON CAST(s.ProjectID AS VARCHAR) = c.ProjectID
  GROUP BY ALL),
rates AS (
  SELECT Sub_Category, CASE WHEN addressable > 0 THEN CAST(savings AS DOUBLE) / CAST(addressable AS DOUBLE) END AS rate
  FROM base JOIN saved USING (Sub_Category))
SELECT Client_ID, Subcategory, CAST(total AS DOUBLE) AS spend, rate AS savings_rate, CAST(total AS DOUBLE) * rate AS potential_savings
FROM bought LEFT JOIN rates ON Sub_Category = Subcategory
WHERE total > 0 AND NOT EXISTS (
  SELECT 1 FROM sourcing_projects p WHERE p.ClientID = Client_ID AND p.Sub_Category = Subcategory)
