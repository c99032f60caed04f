-- with: aliases_clean
s2c_curated AS (
  SELECT CAST(d.ProjectID AS VARCHAR) AS ProjectID, s.ClientID, s.Project_status, s.Project_type,
         CASE WHEN s.Region LIKE '%;%' THEN 'Global' ELSE s.Region END AS Region,
         CASE WHEN s.Country LIKE '%;%' THEN 'Multiple' ELSE s.Country END AS Country,
         s.Practice, s.Category, s.Sub_Category, s.Total_Spend_Project_USD, s.Addressable_Spend_USD,
         coalesce(a.ORG_NAME, d.ORIG_Supplier_Name) AS Supplier_Name, d.Incumbent_status, d.Preferred_status,
         d.RFP_Invite_status, d.Invited_Reason, d.Participated_status, d.Participated_Reason, d.Award_status,
         d.Award_Reason, d.Total_awarded_spend_USD, d.Project_savings_USD, c.Supplier_Contact_Name,
         c.Supplier_Contact_Email, c.Supplier_Contact_Phone, c.Supplier_Contact_Location
  FROM sourcing_suppliers d
  LEFT JOIN sourcing_projects s ON s.ProjectID = CAST(d.ProjectID AS VARCHAR)
  LEFT JOIN sourcing_contacts c ON c.ProjectID = d.ProjectID
  LEFT JOIN aliases_clean a ON a.ORG_NAME_VARIATION = d.ORIG_Supplier_Name)
