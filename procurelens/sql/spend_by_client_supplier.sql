-- with: qualified
WITH pairs AS (
  SELECT Client_ID, Supplier_Name_Normalized, count(*) AS invoices, coalesce(sum(amount), 0) AS spend
  FROM qualified WHERE Supplier_Name_Normalized IS NOT NULL
  GROUP BY Client_ID, Supplier_Name_Normalized),
clients AS (SELECT Client_ID, sum(spend) AS total FROM pairs GROUP BY Client_ID)
SELECT p.Client_ID, p.Supplier_Name_Normalized, p.invoices, CAST(p.spend AS DOUBLE) AS spend,
       CAST(p.spend AS DOUBLE) / NULLIF(CAST(c.total AS DOUBLE), 0) AS share_of_client
FROM pairs p JOIN clients c ON c.Client_ID = p.Client_ID
