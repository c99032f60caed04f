-- with: spine, blocks
SELECT s.Supplier_Name_Normalized, s.Practice, s.Category, s.Subcategory, s.Region, s.Country, w.Awarded_Projects_Num_S2C, w.Invited_Projects_Num_S2C, w.Awarded_Invited_Supplier_Percentage_S2C
FROM spine s LEFT JOIN award_block w
  ON w.Supplier_Name_Normalized = s.Supplier_Name_Normalized AND w.Subcategory = s.Subcategory
