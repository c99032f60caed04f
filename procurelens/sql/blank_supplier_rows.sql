SELECT 'invoice_spend' AS source, count(*) AS rows, count(*) FILTER (WHERE NORMALIZED_SUPPLIER_NAME IS NULL) AS null_rows,
       count(*) FILTER (WHERE NORMALIZED_SUPPLIER_NAME = '') AS empty_rows,
       count(*) FILTER (WHERE regexp_full_match(NORMALIZED_SUPPLIER_NAME, '[\t\n\v\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+')) AS space_rows,
       count(*) FILTER (WHERE regexp_matches(NORMALIZED_SUPPLIER_NAME, '^[\t\n\v\f\r\x{1C}-\x{1F}\x{85}\p{Z}]|[\t\n\v\f\r\x{1C}-\x{1F}\x{85}\p{Z}]$') AND NOT regexp_full_match(NORMALIZED_SUPPLIER_NAME, '[\t\n\v\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+')) AS padded_rows
FROM invoice_spend
UNION ALL
SELECT 'po_lines' AS source, count(*) AS rows, count(*) FILTER (WHERE Supplier_Name_Original IS NULL) AS null_rows,
       count(*) FILTER (WHERE Supplier_Name_Original = '') AS empty_rows,
       count(*) FILTER (WHERE regexp_full_match(Supplier_Name_Original, '[\t\n\v\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+')) AS space_rows,
       count(*) FILTER (WHERE regexp_matches(Supplier_Name_Original, '^[\t\n\v\f\r\x{1C}-\x{1F}\x{85}\p{Z}]|[\t\n\v\f\r\x{1C}-\x{1F}\x{85}\p{Z}]$') AND NOT regexp_full_match(Supplier_Name_Original, '[\t\n\v\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+')) AS padded_rows
FROM po_lines
UNION ALL
SELECT 'pr_headers' AS source, count(*) AS rows, count(*) FILTER (WHERE Supplier_Name_Original IS NULL) AS null_rows,
       count(*) FILTER (WHERE Supplier_Name_Original = '') AS empty_rows,
       count(*) FILTER (WHERE regexp_full_match(Supplier_Name_Original, '[\t\n\v\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+')) AS space_rows,
       count(*) FILTER (WHERE regexp_matches(Supplier_Name_Original, '^[\t\n\v\f\r\x{1C}-\x{1F}\x{85}\p{Z}]|[\t\n\v\f\r\x{1C}-\x{1F}\x{85}\p{Z}]$') AND NOT regexp_full_match(Supplier_Name_Original, '[\t\n\v\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+')) AS padded_rows
FROM pr_headers
UNION ALL
SELECT 'pr_details' AS source, count(*) AS rows, count(*) FILTER (WHERE Supplier_Name_Original IS NULL) AS null_rows,
       count(*) FILTER (WHERE Supplier_Name_Original = '') AS empty_rows,
       count(*) FILTER (WHERE regexp_full_match(Supplier_Name_Original, '[\t\n\v\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+')) AS space_rows,
       count(*) FILTER (WHERE regexp_matches(Supplier_Name_Original, '^[\t\n\v\f\r\x{1C}-\x{1F}\x{85}\p{Z}]|[\t\n\v\f\r\x{1C}-\x{1F}\x{85}\p{Z}]$') AND NOT regexp_full_match(Supplier_Name_Original, '[\t\n\v\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+')) AS padded_rows
FROM pr_details
UNION ALL
SELECT 'sourcing_suppliers' AS source, count(*) AS rows, count(*) FILTER (WHERE ORIG_Supplier_Name IS NULL) AS null_rows,
       count(*) FILTER (WHERE ORIG_Supplier_Name = '') AS empty_rows,
       count(*) FILTER (WHERE regexp_full_match(ORIG_Supplier_Name, '[\t\n\v\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+')) AS space_rows,
       count(*) FILTER (WHERE regexp_matches(ORIG_Supplier_Name, '^[\t\n\v\f\r\x{1C}-\x{1F}\x{85}\p{Z}]|[\t\n\v\f\r\x{1C}-\x{1F}\x{85}\p{Z}]$') AND NOT regexp_full_match(ORIG_Supplier_Name, '[\t\n\v\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+')) AS padded_rows
FROM sourcing_suppliers
UNION ALL
SELECT 'supplier_lists' AS source, count(*) AS rows, count(*) FILTER (WHERE Supplier_Name IS NULL) AS null_rows,
       count(*) FILTER (WHERE Supplier_Name = '') AS empty_rows,
       count(*) FILTER (WHERE regexp_full_match(Supplier_Name, '[\t\n\v\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+')) AS space_rows,
       count(*) FILTER (WHERE regexp_matches(Supplier_Name, '^[\t\n\v\f\r\x{1C}-\x{1F}\x{85}\p{Z}]|[\t\n\v\f\r\x{1C}-\x{1F}\x{85}\p{Z}]$') AND NOT regexp_full_match(Supplier_Name, '[\t\n\v\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+')) AS padded_rows
FROM supplier_lists
