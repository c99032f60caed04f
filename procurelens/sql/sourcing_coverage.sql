SELECT d.ORIG_Supplier_Name AS Supplier_Name, count(*) AS rows
FROM sourcing_projects s
LEFT JOIN sourcing_suppliers d ON CAST(d.ProjectID AS VARCHAR) = s.ProjectID
LEFT JOIN sourcing_contacts c ON CAST(c.ProjectID AS VARCHAR) = s.ProjectID
WHERE d.ORIG_Supplier_Name IS NOT NULL
GROUP BY d.ORIG_Supplier_Name
