-- with: name_links
WITH projects AS (
  SELECT DISTINCT ProjectID, Project_status, Sub_Category, CASE WHEN contains(Region, ';') THEN 'Global' ELSE Region END AS Region
  FROM sourcing_projects),
members AS (
  SELECT CAST(s.ProjectID AS VARCHAR) AS ProjectID, l.supplier, s.Award_status
  FROM sourcing_suppliers s JOIN usable_links l ON l.raw_name = s.ORIG_Supplier_Name),
awards AS (
  SELECT DISTINCT p.Sub_Category, p.Region, p.ProjectID, m.supplier
  FROM projects p JOIN members m USING (ProjectID) WHERE p.Project_status = 'Completed' AND m.Award_status = 1),
scored AS (
  SELECT o.ProjectID, o.Sub_Category, o.Region, a.supplier, count(DISTINCT a.ProjectID) AS awarded,
         count(DISTINCT a.ProjectID) FILTER (WHERE a.Region = o.Region) AS regional
  FROM (SELECT DISTINCT ProjectID, Sub_Category, Region FROM projects WHERE Project_status = 'In Progress' AND Sub_Category <> '') o
  JOIN awards a USING (Sub_Category)
  WHERE NOT EXISTS (SELECT 1 FROM members m WHERE m.ProjectID = o.ProjectID AND m.supplier = a.supplier)
  GROUP BY ALL)
SELECT ProjectID, Sub_Category AS Subcategory, Region,
       row_number() OVER (PARTITION BY ProjectID, Sub_Category, Region ORDER BY awarded DESC, regional DESC, supplier) AS position,
       supplier AS Supplier_Name, awarded AS awarded_projects, regional AS regional_awards
FROM scored QUALIFY position <= 10
