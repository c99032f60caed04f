-- with: aliases_clean
name_links AS (
  SELECT DISTINCT r.raw_name, coalesce(a.ORG_NAME, r.raw_name) AS supplier
  FROM (SELECT Supplier_Name_Original AS raw_name FROM po_lines
        UNION SELECT Supplier_Name_Original FROM pr_headers
        UNION SELECT Supplier_Name_Original FROM pr_details
        UNION SELECT ORIG_Supplier_Name FROM sourcing_suppliers) r
  LEFT JOIN aliases_clean a ON a.ORG_NAME_VARIATION = r.raw_name
  WHERE r.raw_name IS NOT NULL),
usable_links AS (
  SELECT raw_name, supplier FROM name_links
  WHERE supplier <> ''
    AND NOT regexp_matches(supplier, '(?i)(training supplier|generic supplier|test supplier|testing supplier|various supplier|consulting supplier|dummy)')
    AND NOT regexp_matches(supplier, '[^a-zA-Z\t\n\v\f\r\x{1C}-\x{1F}\x{85}\p{Z}]'))
