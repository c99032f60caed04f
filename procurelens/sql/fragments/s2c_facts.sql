-- with: s2c_curated
s2c_facts AS (
  SELECT Supplier_Name AS Supplier_Name_Normalized,
         coalesce(nullif(Practice, ''), 'UNAVAILABLE') AS Practice,
         coalesce(nullif(Category, ''), 'UNAVAILABLE') AS Category,
         coalesce(nullif(Sub_Category, ''), 'UNAVAILABLE') AS Subcategory,
         coalesce(nullif(Region, ''), 'UNAVAILABLE') AS Region,
         coalesce(nullif(Country, ''), 'UNAVAILABLE') AS Country,
         ProjectID, ClientID, Total_Spend_Project_USD, Addressable_Spend_USD, Project_savings_USD,
         Incumbent_status, Award_status, RFP_Invite_status
  FROM s2c_curated WHERE Supplier_Name IS NOT NULL)
