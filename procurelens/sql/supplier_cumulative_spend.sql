-- with: spine, blocks
SELECT s.Supplier_Name_Normalized, s.Practice, s.Category, s.Subcategory, s.Region, s.Country,
       coalesce(sp.Total_Spend, 0) + coalesce(sc.Total_Spend_S2C, 0) + coalesce(po.Total_PO_Value_Num_P2P, 0)
         + coalesce(pr.Total_PR_Value_Num_P2P, 0) AS Cumulative_Spend
FROM spine s
LEFT JOIN spend_block sp ON sp.Supplier_Name_Normalized = s.Supplier_Name_Normalized AND sp.Practice = s.Practice AND sp.Category = s.Category AND sp.Subcategory = s.Subcategory AND sp.Region = s.Region AND sp.Country = s.Country
LEFT JOIN s2c_block sc ON sc.Supplier_Name_Normalized = s.Supplier_Name_Normalized AND sc.Practice = s.Practice AND sc.Category = s.Category AND sc.Subcategory = s.Subcategory AND sc.Region = s.Region AND sc.Country = s.Country
LEFT JOIN po_block po ON po.Supplier_Name_Normalized = s.Supplier_Name_Normalized AND po.Practice = s.Practice AND po.Category = s.Category AND po.Subcategory = s.Subcategory AND po.Region = s.Region AND po.Country = s.Country
LEFT JOIN pr_block pr ON pr.Supplier_Name_Normalized = s.Supplier_Name_Normalized AND pr.Practice = s.Practice AND pr.Category = s.Category AND pr.Subcategory = s.Subcategory AND pr.Region = s.Region AND pr.Country = s.Country
