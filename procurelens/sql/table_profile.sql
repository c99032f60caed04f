SELECT 'invoice_spend' AS table_name, (SELECT count(*) FROM invoice_spend) AS rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'invoice_spend') AS columns
UNION ALL
SELECT 'po_lines' AS table_name, (SELECT count(*) FROM po_lines) AS rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'po_lines') AS columns
UNION ALL
SELECT 'fx_rates' AS table_name, (SELECT count(*) FROM fx_rates) AS rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'fx_rates') AS columns
UNION ALL
SELECT 'org_aliases' AS table_name, (SELECT count(*) FROM org_aliases) AS rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'org_aliases') AS columns
UNION ALL
SELECT 'pr_headers' AS table_name, (SELECT count(*) FROM pr_headers) AS rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'pr_headers') AS columns
UNION ALL
SELECT 'pr_details' AS table_name, (SELECT count(*) FROM pr_details) AS rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'pr_details') AS columns
UNION ALL
SELECT 'sourcing_projects' AS table_name, (SELECT count(*) FROM sourcing_projects) AS rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'sourcing_projects') AS columns
UNION ALL
SELECT 'sourcing_suppliers' AS table_name, (SELECT count(*) FROM sourcing_suppliers) AS rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'sourcing_suppliers') AS columns
UNION ALL
SELECT 'sourcing_contacts' AS table_name, (SELECT count(*) FROM sourcing_contacts) AS rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'sourcing_contacts') AS columns
UNION ALL
SELECT 'supplier_lists' AS table_name, (SELECT count(*) FROM supplier_lists) AS rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'supplier_lists') AS columns
