-- with: pr_cut, aliases_clean
pr_curated AS (
  SELECT p.ClientID, p.PR_Number, p.Supplier_Name_Original,
         coalesce(a.ORG_NAME, p.Supplier_Name_Original) AS Supplier_Name_Normalized, p.Region, p.Country,
         CAST(p.Value_PR_USD AS DOUBLE) AS Value_PR_USD, p.PR_Completion_Date, c.share AS PR_Count_Percentage,
         p.Practice, p.Category, p.Subcategory
  FROM pr_stacked p
  JOIN pr_cut c ON p.Supplier_Name_Original = c.k AND c.kept
  LEFT JOIN aliases_clean a ON a.ORG_NAME_VARIATION = p.Supplier_Name_Original)
