pr_stacked AS (
  SELECT ClientID, PR_Number, Supplier_Name_Original, Supplier_Id, Region, Country, Practice, Category,
         Subcategory, Value_PR_USD, PR_Completion_Date, CAST(NULL AS BIGINT) AS PR_Line
  FROM pr_headers
  UNION ALL
  SELECT ClientID, PR_Number, Supplier_Name_Original, CAST(NULL AS BIGINT) AS Supplier_Id, Region, Country,
         Practice, Category, Subcategory, Value_PR_USD, PR_Completion_Date, PR_Line
  FROM pr_details)
