-- with: po_conv, aliases_clean
WITH lines AS (
  SELECT coalesce(a.ORG_NAME, p.Supplier_Name_Original) AS Supplier_Name_Normalized,
         coalesce(nullif(p.Subcategory, ''), 'UNAVAILABLE') AS Subcategory, p.ClientID,
         CASE WHEN p.LINE_CURRENCY = 'USD' OR (p.effective_at IS NOT NULL AND p.rate_multiplier IS NOT NULL)
              THEN CAST(p.Value_PO_USD AS DECIMAL(38, 9)) END AS usd
  FROM po_usd p LEFT JOIN aliases_clean a ON a.ORG_NAME_VARIATION = p.Supplier_Name_Original
  WHERE p.Supplier_Name_Original IS NOT NULL),
per_client AS (
  SELECT Supplier_Name_Normalized, Subcategory, ClientID,
         CASE WHEN ClientID IS NOT NULL THEN CAST(sum(usd) AS DOUBLE) / NULLIF(count(usd), 0) END AS client_avg
  FROM lines GROUP BY Supplier_Name_Normalized, Subcategory, ClientID),
spread AS (
  SELECT Supplier_Name_Normalized, Subcategory, count(client_avg) AS clients, min(client_avg) AS low,
         max(client_avg) AS high
  FROM per_client GROUP BY ALL)
SELECT l.Supplier_Name_Normalized, l.Subcategory, count(*) AS lines,
       count(*) - count(l.usd) AS unvalued_lines, s.clients,
       CAST(min(l.usd) AS DOUBLE) AS min_line_usd, CAST(max(l.usd) AS DOUBLE) AS max_line_usd,
       CAST(sum(l.usd) AS DOUBLE) / NULLIF(count(l.usd), 0) AS avg_line_usd,
       CASE WHEN s.clients >= 2 AND s.low > 0 THEN s.high / s.low END AS client_price_ratio
FROM lines l JOIN spread s
  ON s.Supplier_Name_Normalized = l.Supplier_Name_Normalized AND s.Subcategory = l.Subcategory
GROUP BY l.Supplier_Name_Normalized, l.Subcategory, s.clients, s.low, s.high
