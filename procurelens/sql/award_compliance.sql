-- with: name_links, po_conv
WITH awards AS (
  SELECT DISTINCT p.ClientID, coalesce(nullif(p.Sub_Category, ''), 'UNAVAILABLE') AS Subcategory, s.ORIG_Supplier_Name AS raw_name
  FROM sourcing_suppliers s JOIN sourcing_projects p ON p.ProjectID = CAST(s.ProjectID AS VARCHAR) WHERE s.Award_status = 1),
lines AS (
  SELECT CAST(ClientID AS VARCHAR) AS ClientID, coalesce(nullif(Subcategory, ''), 'UNAVAILABLE') AS Subcategory, Supplier_Name_Original,
         CASE WHEN LINE_CURRENCY IS NULL OR LINE_CURRENCY IN ('', 'USD') THEN Value_PO
              WHEN effective_at IS NOT NULL THEN Value_PO_converted END AS usd
  FROM (SELECT DISTINCT * FROM po_conv)),
judged AS (
  SELECT l.*, EXISTS (SELECT 1 FROM awards a JOIN name_links x ON x.raw_name = a.raw_name JOIN name_links y ON y.supplier = x.supplier
                      WHERE a.ClientID = l.ClientID AND a.Subcategory = l.Subcategory AND y.raw_name = l.Supplier_Name_Original
                        AND x.raw_name <> '' AND y.raw_name <> '' AND x.supplier <> '') AS inside
  FROM lines l),
totals AS (
  SELECT ClientID, Subcategory, count(*) AS lines, count(*) - count(usd) AS unvalued,
         coalesce(sum(usd) FILTER (WHERE inside), 0) AS awarded, coalesce(sum(usd) FILTER (WHERE NOT inside), 0) AS other
  FROM judged GROUP BY ALL)
SELECT a.ClientID, a.Subcategory, coalesce(t.lines, 0) AS lines, coalesce(t.unvalued, 0) AS unvalued_lines,
       coalesce(t.awarded, 0) AS awarded_usd, coalesce(t.other, 0) AS other_usd,
       CASE WHEN t.awarded + t.other > 0 THEN t.awarded / (t.awarded + t.other) END AS awarded_share
FROM (SELECT DISTINCT ClientID, Subcategory FROM awards) a LEFT JOIN totals t USING (ClientID, Subcategory)
