-- with: blocks
SELECT Supplier_Name_Normalized, Practice, Category, Subcategory, Region, Country, is_Incumbent_Outlier,
       is_Incumbent_Awarded_Outlier, is_Incumbent_Unawarded_Outlier, is_Unincumbent_Outlier,
       is_Unincumbent_Awarded_Outlier, is_Unincumbent_Unawarded_Outlier
FROM s2c_block
