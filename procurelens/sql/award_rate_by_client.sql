WITH invited AS (
  SELECT p.ClientID, coalesce(nullif(p.Sub_Category, ''), 'UNAVAILABLE') AS Subcategory, p.ProjectID, s.Award_status
  FROM sourcing_suppliers s JOIN sourcing_projects p ON p.ProjectID = CAST(s.ProjectID AS VARCHAR)
  WHERE s.RFP_Invite_status = 1)
SELECT ClientID, Subcategory, count(DISTINCT ProjectID) AS invited_projects,
       count(DISTINCT ProjectID) FILTER (WHERE Award_status = 1) AS awarded_projects,
       count(DISTINCT ProjectID) FILTER (WHERE Award_status = 1) / count(DISTINCT ProjectID) AS award_rate
FROM invited GROUP BY ClientID, Subcategory
