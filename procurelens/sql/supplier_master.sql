-- with: name_links, qualified, pr_stacked
WITH facts AS (
  SELECT raw_name, supplier, CAST(ClientID AS VARCHAR) AS client, Practice, Category, Subcategory
  FROM po_lines JOIN usable_links ON raw_name = Supplier_Name_Original
  UNION ALL
  SELECT raw_name, supplier, ClientID, Practice, Category, Subcategory
  FROM pr_stacked JOIN usable_links ON raw_name = Supplier_Name_Original
  UNION ALL
  SELECT raw_name, supplier, p.ClientID, p.Practice, p.Category, p.Sub_Category
  FROM sourcing_suppliers s JOIN usable_links ON raw_name = s.ORIG_Supplier_Name
  LEFT JOIN (SELECT DISTINCT * FROM sourcing_projects) p ON p.ProjectID = CAST(s.ProjectID AS VARCHAR)
  UNION ALL
  SELECT Supplier_Name_Normalized, Supplier_Name_Normalized, Client_ID, Practice, Category, Subcategory FROM qualified
  WHERE Supplier_Name_Normalized <> ''
    AND NOT regexp_matches(Supplier_Name_Normalized, '(?i)(training supplier|generic supplier|test supplier|testing supplier|various supplier|consulting supplier|dummy)')
    AND NOT regexp_matches(Supplier_Name_Normalized, '[^a-zA-Z\t\n\v\f\r\x{1C}-\x{1F}\x{85}\p{Z}]')),
combos AS (
  SELECT supplier, coalesce(nullif(Practice, ''), 'UNAVAILABLE') AS P, coalesce(nullif(Category, ''), 'UNAVAILABLE') AS C,
         coalesce(nullif(Subcategory, ''), 'UNAVAILABLE') AS S, count(*) AS n
  FROM facts GROUP BY ALL),
main AS (SELECT * FROM combos QUALIFY row_number() OVER (PARTITION BY supplier ORDER BY n DESC, P, C, S) = 1)
SELECT f.supplier AS Supplier_Name_Normalized, count(DISTINCT f.raw_name) AS spellings, count(DISTINCT f.client) AS clients,
       m.P AS Practice, m.C AS Category, m.S AS Subcategory, m.n AS main_rows
FROM facts f JOIN main m USING (supplier) GROUP BY f.supplier, m.P, m.C, m.S, m.n
