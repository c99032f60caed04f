WITH lines AS (
  SELECT PO_Number, coalesce(nullif(LINE_CURRENCY, ''), 'USD') AS Currency, count(*) AS n, coalesce(sum(Value_PO), 0) AS total
  FROM (SELECT DISTINCT * FROM po_lines) GROUP BY ALL),
bills AS (
  SELECT PO_Number, coalesce(nullif(Invoice_Currency, ''), 'USD') AS Currency, count(*) AS n, coalesce(sum(Invoice_Amount), 0) AS total
  FROM (SELECT DISTINCT * FROM supplier_invoices) GROUP BY ALL),
both_sides AS (
  SELECT coalesce(l.PO_Number, b.PO_Number) AS PO_Number, coalesce(l.Currency, b.Currency) AS Currency,
         coalesce(l.n, 0) AS lines, coalesce(b.n, 0) AS invoices,
         CAST(coalesce(l.total, 0) AS DECIMAL(38, 9)) AS ordered, CAST(coalesce(b.total, 0) AS DECIMAL(38, 9)) AS invoiced
  FROM lines l FULL JOIN bills b ON l.PO_Number = b.PO_Number AND l.Currency = b.Currency)
SELECT *, CASE WHEN PO_Number IS NULL OR PO_Number NOT IN (SELECT PO_Number FROM lines WHERE PO_Number IS NOT NULL) THEN 'not ordered'
               WHEN lines = 0 THEN 'other currency' WHEN invoices = 0 THEN 'not invoiced'
               WHEN invoiced < ordered THEN 'open' WHEN invoiced = ordered THEN 'matched' ELSE 'exceeded' END AS status
FROM both_sides
