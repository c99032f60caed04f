WITH monthly AS (
  SELECT coalesce(nullif(Category, ''), 'UNAVAILABLE') AS Category, coalesce(nullif(Subcategory, ''), 'UNAVAILABLE') AS Subcategory,
         CAST(date_trunc('month', Invoice_Date) AS DATE) AS month, coalesce(sum(Value_Invoice_USD), 0) AS spend
  FROM (SELECT DISTINCT * FROM supplier_invoices) WHERE Invoice_Date IS NOT NULL GROUP BY ALL),
years AS (
  SELECT m.Category, m.Subcategory, m.month, m.spend,
         sum(o.spend) FILTER (o.month > m.month - INTERVAL 12 MONTH) AS this_year,
         coalesce(sum(o.spend) FILTER (o.month <= m.month - INTERVAL 12 MONTH), 0) AS year_before
  FROM monthly m JOIN monthly o ON o.Category = m.Category AND o.Subcategory = m.Subcategory
   AND o.month <= m.month AND o.month > m.month - INTERVAL 24 MONTH
  GROUP BY ALL)
SELECT Category, Subcategory, month, CAST(spend AS DOUBLE) AS spend, CAST(this_year AS DOUBLE) AS spend_year,
       CAST(year_before AS DOUBLE) AS spend_year_before,
       CASE WHEN year_before > 0 THEN CAST(this_year - year_before AS DOUBLE) / CAST(year_before AS DOUBLE) END AS change
FROM years
