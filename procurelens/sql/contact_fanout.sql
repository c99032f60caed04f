WITH many AS (
  SELECT ProjectID, count(*) AS contacts FROM sourcing_contacts GROUP BY ProjectID HAVING count(*) >= 2),
rows_per_project AS (SELECT ProjectID, count(*) AS n FROM sourcing_suppliers GROUP BY ProjectID)
SELECT m.ProjectID, m.contacts, coalesce(r.n, 0) AS supplier_rows, coalesce(r.n, 0) * (m.contacts - 1) AS extra_rows
FROM many m LEFT JOIN rows_per_project r ON r.ProjectID = m.ProjectID
