-- with: aliases_clean
spine AS (
  SELECT DISTINCT coalesce(a.ORG_NAME, l.Supplier_Name) AS Supplier_Name_Normalized,
         coalesce(nullif(l.Practice, ''), 'UNAVAILABLE') AS Practice,
         coalesce(nullif(l.Category, ''), 'UNAVAILABLE') AS Category,
         coalesce(nullif(l.Subcategory, ''), 'UNAVAILABLE') AS Subcategory,
         coalesce(nullif(l.Region, ''), 'UNAVAILABLE') AS Region,
         coalesce(nullif(l.Country, ''), 'UNAVAILABLE') AS Country
  FROM supplier_lists l LEFT JOIN aliases_clean a ON a.ORG_NAME_VARIATION = l.Supplier_Name)
