-- with: aliases_clean
WITH named AS (
  SELECT year(i.Invoice_Date) AS y, coalesce(a.ORG_NAME, i.Supplier_Name_Original) AS s, i.Value_Invoice_USD AS v
  FROM (SELECT DISTINCT * FROM supplier_invoices) i
  LEFT JOIN (SELECT DISTINCT * FROM aliases_clean) a ON a.ORG_NAME_VARIATION = i.Supplier_Name_Original
  WHERE i.Invoice_Date IS NOT NULL),
totals AS (SELECT y, s, coalesce(sum(v), 0) AS w FROM named GROUP BY y, s),
years AS (SELECT y, coalesce(sum(v), 0) AS g FROM named GROUP BY y),
-- Every supplier in every year, so that a supplier without invoices has a row of zero.
filled AS (
  SELECT y, s, g, coalesce(w, 0) AS w, CAST(round_even(CAST(coalesce(w, 0) AS DOUBLE) / NULLIF(CAST(g AS DOUBLE), 0) * 1000000, 0) AS BIGINT) AS u
  FROM years CROSS JOIN (SELECT DISTINCT s FROM named WHERE s IS NOT NULL) LEFT JOIN totals USING (y, s)),
cut AS (
  SELECT *, coalesce(u > 0 AND sum(u) OVER (PARTITION BY y ORDER BY w DESC, s ROWS UNBOUNDED PRECEDING) <= 900000, false) AS kept
  FROM filled)
SELECT c.y::INT AS year, c.s AS Supplier_Name_Normalized, CAST(c.w AS DOUBLE) AS total_spend, CAST(c.u AS DOUBLE) / 10000 AS share,
       CASE WHEN NOT coalesce(b.kept, false) THEN 'entered' WHEN c.kept THEN 'stayed' ELSE 'left' END AS change
FROM cut c LEFT JOIN cut b ON b.s = c.s AND b.y = c.y - 1
WHERE c.kept OR b.kept
