-- with: spine, blocks, name_rules
WITH mentioned AS (
  SELECT l.list_name, coalesce(a.ORG_NAME, l.Supplier_Name) AS name
  FROM supplier_lists l LEFT JOIN aliases_clean a ON a.ORG_NAME_VARIATION = l.Supplier_Name),
kept AS (
  SELECT s.* FROM spine s
  JOIN name_rules r ON r.name = CASE WHEN s.Supplier_Name_Normalized = '' THEN 'UNKNOWN' ELSE s.Supplier_Name_Normalized END
  WHERE s.Supplier_Name_Normalized IS NOT NULL AND r.reason IS NULL)
SELECT CASE WHEN s.Supplier_Name_Normalized = '' THEN 'UNKNOWN' ELSE s.Supplier_Name_Normalized END AS Supplier_Name_Normalized,
       s.Practice, s.Category, s.Subcategory, s.Region, s.Country,
       s.Supplier_Name_Normalized IN (SELECT ORG_NAME FROM aliases_clean) AS is_normalized,
       sp.Total_Spend, sp.Spend_Clients_Num, sp.Average_Spend_per_Client_Num, sp.Spend_Invoice_Num,
       sc.Number_of_projects_S2C, sc.Number_of_clients_projects_exec_S2C, sc.Total_Spend_S2C,
       sc.Total_Addressable_Spend_S2C, sc.Total_Savings_S2C, sc.Percentage_Savings_S2C,
       sc.Average_Spend_Per_Project_S2C, sc.Average_Addressable_Spend_Per_Project_S2C,
       sc.Incumbent_Projects_Num_S2C, sc.Incumbent_Awarded_Projects_Num_S2C, sc.Incumbent_Unawarded_Projects_Num_S2C,
       sc.Unincumbent_Invited_Projects_Num_S2C, sc.Unincumbent_Projects_Num_S2C,
       sc.Unincumbent_Awarded_Projects_Num_S2C, sc.Unincumbent_Unwarded_Projects_Num_S2C,
       sc.Incumbent_Supplier_Spend_Percentage_S2C, sc.Incumbent_Awarded_Spend_Percentage_S2C,
       sc.Incumbent_Unawarded_Spend_Percentage_S2C, sc.Unincumbent_Supplier_Spend_Percentage_S2C,
       sc.Unincumbent_Awarded_Spend_Percentage_S2C, sc.Unincumbent_Unawarded_Spend_Percentage_S2C,
       w.Awarded_Invited_Supplier_Percentage_S2C,
       po.Total_PO_Num_P2P, po.Total_PO_Client_Num_P2P, po.Average_PO_per_Client_Num_P2P, po.Total_PO_Value_Num_P2P,
       pr.Total_PR_Num_P2P, pr.Total_PR_Client_Num_P2P, pr.Average_PR_per_Client_Num_P2P, pr.Total_PR_Value_Num_P2P,
       EXISTS (SELECT 1 FROM mentioned m WHERE m.name = s.Supplier_Name_Normalized AND m.list_name = 'S2C') AS is_in_S2C,
       EXISTS (SELECT 1 FROM mentioned m WHERE m.name = s.Supplier_Name_Normalized AND m.list_name = 'Spend') AS is_in_Spend,
       EXISTS (SELECT 1 FROM mentioned m WHERE m.name = s.Supplier_Name_Normalized AND m.list_name = 'P2PPO') AS is_in_P2PPO,
       EXISTS (SELECT 1 FROM mentioned m WHERE m.name = s.Supplier_Name_Normalized AND m.list_name = 'P2PPR') AS is_in_P2PPR,
       coalesce(sc.savings_outlier, false) AS is_Outlier,
       coalesce(sp.Total_Spend, 0) + coalesce(sc.Total_Spend_S2C, 0) + coalesce(po.Total_PO_Value_Num_P2P, 0)
         + coalesce(pr.Total_PR_Value_Num_P2P, 0) AS Cumulative_Spend,
       sc.is_Incumbent_Outlier, sc.is_Incumbent_Awarded_Outlier, sc.is_Incumbent_Unawarded_Outlier,
       sc.is_Unincumbent_Outlier, sc.is_Unincumbent_Awarded_Outlier, sc.is_Unincumbent_Unawarded_Outlier,
       w.Awarded_Projects_Num_S2C, w.Invited_Projects_Num_S2C
FROM kept s
LEFT JOIN spend_block sp ON sp.Supplier_Name_Normalized = s.Supplier_Name_Normalized AND sp.Practice = s.Practice AND sp.Category = s.Category AND sp.Subcategory = s.Subcategory AND sp.Region = s.Region AND sp.Country = s.Country
LEFT JOIN s2c_block sc ON sc.Supplier_Name_Normalized = s.Supplier_Name_Normalized AND sc.Practice = s.Practice AND sc.Category = s.Category AND sc.Subcategory = s.Subcategory AND sc.Region = s.Region AND sc.Country = s.Country
LEFT JOIN po_block po ON po.Supplier_Name_Normalized = s.Supplier_Name_Normalized AND po.Practice = s.Practice AND po.Category = s.Category AND po.Subcategory = s.Subcategory AND po.Region = s.Region AND po.Country = s.Country
LEFT JOIN pr_block pr ON pr.Supplier_Name_Normalized = s.Supplier_Name_Normalized AND pr.Practice = s.Practice AND pr.Category = s.Category AND pr.Subcategory = s.Subcategory AND pr.Region = s.Region AND pr.Country = s.Country
LEFT JOIN award_block w ON w.Supplier_Name_Normalized = s.Supplier_Name_Normalized AND w.Subcategory = s.Subcategory
