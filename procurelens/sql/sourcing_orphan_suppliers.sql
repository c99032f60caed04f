SELECT d.ProjectID, count(*) AS supplier_rows, count(DISTINCT d.ORIG_Supplier_Name) AS suppliers
FROM sourcing_suppliers d
WHERE NOT EXISTS (SELECT 1 FROM sourcing_projects s WHERE s.ProjectID = CAST(d.ProjectID AS VARCHAR))
GROUP BY d.ProjectID
