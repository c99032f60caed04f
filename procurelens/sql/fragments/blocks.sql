-- with: spend_curated, s2c_facts, po_curated, pr_curated
spend_block AS (
  SELECT Supplier_Name_Normalized,
         coalesce(nullif(Practice, ''), 'UNAVAILABLE') AS Practice,
         coalesce(nullif(Category, ''), 'UNAVAILABLE') AS Category,
         coalesce(nullif(Subcategory, ''), 'UNAVAILABLE') AS Subcategory,
         coalesce(nullif(Region, ''), 'UNAVAILABLE') AS Region,
         coalesce(nullif(Country, ''), 'UNAVAILABLE') AS Country,
         CAST(coalesce(sum(amount), 0) AS DOUBLE) AS Total_Spend,
         count(DISTINCT Client_ID) AS Spend_Clients_Num,
         count(*) AS Spend_Invoice_Num,
         CAST(coalesce(sum(amount), 0) AS DOUBLE) / NULLIF(count(DISTINCT Client_ID), 0) AS Average_Spend_per_Client_Num
  FROM spend_curated GROUP BY ALL),
s2c_block AS (
  SELECT Supplier_Name_Normalized, Practice, Category, Subcategory, Region, Country,
         count(DISTINCT ProjectID) AS Number_of_projects_S2C,
         count(DISTINCT ClientID) AS Number_of_clients_projects_exec_S2C,
         CAST(coalesce(sum(Total_Spend_Project_USD), 0) AS DOUBLE) AS Total_Spend_S2C,
         CAST(coalesce(sum(Addressable_Spend_USD), 0) AS DOUBLE) AS Total_Addressable_Spend_S2C,
         CAST(coalesce(sum(Project_savings_USD), 0) AS DOUBLE) AS Total_Savings_S2C,
         CAST(coalesce(sum(Project_savings_USD), 0) AS DOUBLE) / NULLIF(CAST(coalesce(sum(Addressable_Spend_USD), 0) AS DOUBLE), 0) AS Percentage_Savings_S2C,
         CAST(coalesce(sum(Total_Spend_Project_USD), 0) AS DOUBLE) / NULLIF(count(DISTINCT ProjectID), 0) AS Average_Spend_Per_Project_S2C,
         CAST(coalesce(sum(Addressable_Spend_USD), 0) AS DOUBLE) / NULLIF(count(DISTINCT ProjectID), 0) AS Average_Addressable_Spend_Per_Project_S2C,
         CASE WHEN count(*) FILTER (WHERE Incumbent_status = 1) > 0 THEN count(DISTINCT ProjectID) FILTER (WHERE Incumbent_status = 1) END AS Incumbent_Projects_Num_S2C,
         CASE WHEN count(*) FILTER (WHERE Incumbent_status = 1 AND Award_status = 1) > 0 THEN count(DISTINCT ProjectID) FILTER (WHERE Incumbent_status = 1 AND Award_status = 1) END AS Incumbent_Awarded_Projects_Num_S2C,
         CASE WHEN count(*) FILTER (WHERE Incumbent_status = 1 AND Award_status = 0) > 0 THEN count(DISTINCT ProjectID) FILTER (WHERE Incumbent_status = 1 AND Award_status = 0) END AS Incumbent_Unawarded_Projects_Num_S2C,
         CASE WHEN count(*) FILTER (WHERE Incumbent_status = 0 AND RFP_Invite_status = 1) > 0 THEN count(DISTINCT ProjectID) FILTER (WHERE Incumbent_status = 0 AND RFP_Invite_status = 1) END AS Unincumbent_Invited_Projects_Num_S2C,
         CASE WHEN count(*) FILTER (WHERE Incumbent_status = 0) > 0 THEN count(DISTINCT ProjectID) FILTER (WHERE Incumbent_status = 0) END AS Unincumbent_Projects_Num_S2C,
         CASE WHEN count(*) FILTER (WHERE Incumbent_status = 0 AND Award_status = 1) > 0 THEN count(DISTINCT ProjectID) FILTER (WHERE Incumbent_status = 0 AND Award_status = 1) END AS Unincumbent_Awarded_Projects_Num_S2C,
         CASE WHEN count(*) FILTER (WHERE Incumbent_status = 0 AND Award_status = 0) > 0 THEN count(DISTINCT ProjectID) FILTER (WHERE Incumbent_status = 0 AND Award_status = 0) END AS Unincumbent_Unwarded_Projects_Num_S2C,
         CASE WHEN count(*) FILTER (WHERE Incumbent_status = 1) > 0 THEN CAST(coalesce(sum(Project_savings_USD) FILTER (WHERE Incumbent_status = 1), 0) AS DOUBLE) / NULLIF(CAST(coalesce(sum(Addressable_Spend_USD) FILTER (WHERE Incumbent_status = 1), 0) AS DOUBLE), 0) END AS Incumbent_Supplier_Spend_Percentage_S2C,
         CASE WHEN count(*) FILTER (WHERE Incumbent_status = 1 AND Award_status = 1) > 0 THEN CAST(coalesce(sum(Project_savings_USD) FILTER (WHERE Incumbent_status = 1 AND Award_status = 1), 0) AS DOUBLE) / NULLIF(CAST(coalesce(sum(Addressable_Spend_USD) FILTER (WHERE Incumbent_status = 1 AND Award_status = 1), 0) AS DOUBLE), 0) END AS Incumbent_Awarded_Spend_Percentage_S2C,
         CASE WHEN count(*) FILTER (WHERE Incumbent_status = 1 AND Award_status = 0) > 0 THEN CAST(coalesce(sum(Project_savings_USD) FILTER (WHERE Incumbent_status = 1 AND Award_status = 0), 0) AS DOUBLE) / NULLIF(CAST(coalesce(sum(Addressable_Spend_USD) FILTER (WHERE Incumbent_status = 1 AND Award_status = 0), 0) AS DOUBLE), 0) END AS Incumbent_Unawarded_Spend_Percentage_S2C,
         CASE WHEN count(*) FILTER (WHERE Incumbent_status = 0) > 0 THEN CAST(coalesce(sum(Project_savings_USD) FILTER (WHERE Incumbent_status = 0), 0) AS DOUBLE) / NULLIF(CAST(coalesce(sum(Addressable_Spend_USD) FILTER (WHERE Incumbent_status = 0), 0) AS DOUBLE), 0) END AS Unincumbent_Supplier_Spend_Percentage_S2C,
         CASE WHEN count(*) FILTER (WHERE Incumbent_status = 0 AND Award_status = 1) > 0 THEN CAST(coalesce(sum(Project_savings_USD) FILTER (WHERE Incumbent_status = 0 AND Award_status = 1), 0) AS DOUBLE) / NULLIF(CAST(coalesce(sum(Addressable_Spend_USD) FILTER (WHERE Incumbent_status = 0 AND Award_status = 1), 0) AS DOUBLE), 0) END AS Unincumbent_Awarded_Spend_Percentage_S2C,
         CASE WHEN count(*) FILTER (WHERE Incumbent_status = 0 AND Award_status = 0) > 0 THEN CAST(coalesce(sum(Project_savings_USD) FILTER (WHERE Incumbent_status = 0 AND Award_status = 0), 0) AS DOUBLE) / NULLIF(CAST(coalesce(sum(Addressable_Spend_USD) FILTER (WHERE Incumbent_status = 0 AND Award_status = 0), 0) AS DOUBLE), 0) END AS Unincumbent_Unawarded_Spend_Percentage_S2C,
         CASE WHEN count(*) FILTER (WHERE Incumbent_status = 1) > 0 THEN coalesce(sum(Project_savings_USD) FILTER (WHERE Incumbent_status = 1), 0) > coalesce(sum(Addressable_Spend_USD) FILTER (WHERE Incumbent_status = 1), 0) END AS is_Incumbent_Outlier,
         CASE WHEN count(*) FILTER (WHERE Incumbent_status = 1 AND Award_status = 1) > 0 THEN coalesce(sum(Project_savings_USD) FILTER (WHERE Incumbent_status = 1 AND Award_status = 1), 0) > coalesce(sum(Addressable_Spend_USD) FILTER (WHERE Incumbent_status = 1 AND Award_status = 1), 0) END AS is_Incumbent_Awarded_Outlier,
         CASE WHEN count(*) FILTER (WHERE Incumbent_status = 1 AND Award_status = 0) > 0 THEN coalesce(sum(Project_savings_USD) FILTER (WHERE Incumbent_status = 1 AND Award_status = 0), 0) > coalesce(sum(Addressable_Spend_USD) FILTER (WHERE Incumbent_status = 1 AND Award_status = 0), 0) END AS is_Incumbent_Unawarded_Outlier,
         CASE WHEN count(*) FILTER (WHERE Incumbent_status = 0) > 0 THEN coalesce(sum(Project_savings_USD) FILTER (WHERE Incumbent_status = 0), 0) > coalesce(sum(Addressable_Spend_USD) FILTER (WHERE Incumbent_status = 0), 0) END AS is_Unincumbent_Outlier,
         CASE WHEN count(*) FILTER (WHERE Incumbent_status = 0 AND Award_status = 1) > 0 THEN coalesce(sum(Project_savings_USD) FILTER (WHERE Incumbent_status = 0 AND Award_status = 1), 0) > coalesce(sum(Addressable_Spend_USD) FILTER (WHERE Incumbent_status = 0 AND Award_status = 1), 0) END AS is_Unincumbent_Awarded_Outlier,
         CASE WHEN count(*) FILTER (WHERE Incumbent_status = 0 AND Award_status = 0) > 0 THEN coalesce(sum(Project_savings_USD) FILTER (WHERE Incumbent_status = 0 AND Award_status = 0), 0) > coalesce(sum(Addressable_Spend_USD) FILTER (WHERE Incumbent_status = 0 AND Award_status = 0), 0) END AS is_Unincumbent_Unawarded_Outlier,
         coalesce(sum(Project_savings_USD), 0) > coalesce(sum(Addressable_Spend_USD), 0) AS savings_outlier
  FROM s2c_facts GROUP BY Supplier_Name_Normalized, Practice, Category, Subcategory, Region, Country),
award_block AS (
  SELECT Supplier_Name_Normalized, Subcategory,
         count(DISTINCT ProjectID) FILTER (WHERE Award_status = 1) AS Awarded_Projects_Num_S2C,
         NULLIF(count(DISTINCT ProjectID) FILTER (WHERE RFP_Invite_status = 1), 0) AS Invited_Projects_Num_S2C,
         CAST(count(DISTINCT ProjectID) FILTER (WHERE Award_status = 1) AS DOUBLE)
           / NULLIF(count(DISTINCT ProjectID) FILTER (WHERE RFP_Invite_status = 1), 0) AS Awarded_Invited_Supplier_Percentage_S2C
  FROM s2c_facts GROUP BY Supplier_Name_Normalized, Subcategory
  HAVING count(*) FILTER (WHERE Award_status = 1) > 0),
po_facts AS (
  SELECT DISTINCT Supplier_Name_Normalized,
         coalesce(nullif(Practice, ''), 'UNAVAILABLE') AS Practice,
         coalesce(nullif(Category, ''), 'UNAVAILABLE') AS Category,
         coalesce(nullif(Subcategory, ''), 'UNAVAILABLE') AS Subcategory,
         coalesce(nullif(Region, ''), 'UNAVAILABLE') AS Region,
         coalesce(nullif(Country, ''), 'UNAVAILABLE') AS Country,
         ClientID, PO_Number, coalesce(Value_PO_converted, Value_PO) AS value
  FROM po_curated),
po_block AS (
  SELECT Supplier_Name_Normalized, Practice, Category, Subcategory, Region, Country,
         count(DISTINCT PO_Number) AS Total_PO_Num_P2P, count(DISTINCT ClientID) AS Total_PO_Client_Num_P2P,
         CAST(coalesce(sum(CAST(value AS DECIMAL(38, 9))), 0) AS DOUBLE) AS Total_PO_Value_Num_P2P,
         CAST(count(DISTINCT PO_Number) AS DOUBLE) / NULLIF(count(DISTINCT ClientID), 0) AS Average_PO_per_Client_Num_P2P
  FROM po_facts GROUP BY ALL),
pr_facts AS (
  SELECT DISTINCT Supplier_Name_Normalized,
         coalesce(nullif(Practice, ''), 'UNAVAILABLE') AS Practice,
         coalesce(nullif(Category, ''), 'UNAVAILABLE') AS Category,
         coalesce(nullif(Subcategory, ''), 'UNAVAILABLE') AS Subcategory,
         coalesce(nullif(Region, ''), 'UNAVAILABLE') AS Region,
         coalesce(nullif(Country, ''), 'UNAVAILABLE') AS Country,
         ClientID, PR_Number, Value_PR_USD
  FROM pr_curated),
pr_block AS (
  SELECT Supplier_Name_Normalized, Practice, Category, Subcategory, Region, Country,
         count(DISTINCT PR_Number) AS Total_PR_Num_P2P, count(DISTINCT ClientID) AS Total_PR_Client_Num_P2P,
         CAST(coalesce(sum(CAST(Value_PR_USD AS DECIMAL(38, 9))), 0) AS DOUBLE) AS Total_PR_Value_Num_P2P,
         CAST(count(DISTINCT PR_Number) AS DOUBLE) / NULLIF(count(DISTINCT ClientID), 0) AS Average_PR_per_Client_Num_P2P
  FROM pr_facts GROUP BY ALL)
