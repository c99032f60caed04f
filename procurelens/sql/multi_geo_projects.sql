SELECT DISTINCT ProjectID, Region, Country,
       CASE WHEN Region LIKE '%;%' THEN 'Global' ELSE Region END AS Region_label,
       CASE WHEN Country LIKE '%;%' THEN 'Multiple' ELSE Country END AS Country_label
FROM sourcing_projects
WHERE Region LIKE '%;%' OR Country LIKE '%;%'
