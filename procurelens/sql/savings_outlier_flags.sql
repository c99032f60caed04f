-- with: spine, blocks
SELECT s.Supplier_Name_Normalized, s.Practice, s.Category, s.Subcategory, s.Region, s.Country, coalesce(sc.savings_outlier, false) AS is_Outlier
FROM spine s
LEFT JOIN s2c_block sc ON sc.Supplier_Name_Normalized = s.Supplier_Name_Normalized AND sc.Practice = s.Practice AND sc.Category = s.Category AND sc.Subcategory = s.Subcategory AND sc.Region = s.Region AND sc.Country = s.Country
