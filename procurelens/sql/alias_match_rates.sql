-- with: aliases_clean
SELECT 'po_lines' AS source, count(*) AS rows, count(Supplier_Name_Original) AS named_rows,
       count(*) FILTER (WHERE Supplier_Name_Original IN (SELECT ORG_NAME_VARIATION FROM aliases_clean)) AS matched_rows
FROM po_lines
UNION ALL
SELECT 'pr_headers', count(*), count(Supplier_Name_Original),
       count(*) FILTER (WHERE Supplier_Name_Original IN (SELECT ORG_NAME_VARIATION FROM aliases_clean))
FROM pr_headers
UNION ALL
SELECT 'pr_details', count(*), count(Supplier_Name_Original),
       count(*) FILTER (WHERE Supplier_Name_Original IN (SELECT ORG_NAME_VARIATION FROM aliases_clean))
FROM pr_details
UNION ALL
SELECT 'sourcing_suppliers', count(*), count(ORIG_Supplier_Name),
       count(*) FILTER (WHERE ORIG_Supplier_Name IN (SELECT ORG_NAME_VARIATION FROM aliases_clean))
FROM sourcing_suppliers
