tagged_names AS (
  SELECT ORIG_Supplier_Name AS raw_name, 'sourcing' AS source FROM sourcing_suppliers
  UNION ALL SELECT Supplier_Name_Original, 'po' FROM po_lines
  UNION ALL SELECT Supplier_Name_Original, 'pr' FROM pr_headers
  UNION ALL SELECT Supplier_Name_Original, 'pr' FROM pr_details
  UNION ALL SELECT NORMALIZED_SUPPLIER_NAME, 'spend' FROM invoice_spend),
name_counts AS (
  SELECT raw_name,
         count(*) FILTER (WHERE source = 'sourcing') AS sourcing_rows,
         count(*) FILTER (WHERE source = 'po') AS po_rows,
         count(*) FILTER (WHERE source = 'pr') AS pr_rows,
         count(*) FILTER (WHERE source = 'spend') AS spend_rows
  FROM tagged_names WHERE raw_name IS NOT NULL GROUP BY raw_name)
