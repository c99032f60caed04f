-- with: aliases_clean
WITH raw AS (
  SELECT Supplier_Name_Original AS raw_name FROM po_lines
  UNION SELECT Supplier_Name_Original FROM pr_headers
  UNION SELECT Supplier_Name_Original FROM pr_details
  UNION SELECT ORIG_Supplier_Name FROM sourcing_suppliers)
SELECT DISTINCT r.raw_name, coalesce(a.ORG_NAME, r.raw_name) AS normalized_name, a.ORG_NAME IS NOT NULL AS is_aliased
FROM raw r LEFT JOIN aliases_clean a ON a.ORG_NAME_VARIATION = r.raw_name
WHERE r.raw_name IS NOT NULL
