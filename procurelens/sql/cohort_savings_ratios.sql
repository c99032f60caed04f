-- with: blocks
SELECT Supplier_Name_Normalized, Practice, Category, Subcategory, Region, Country,
       Incumbent_Supplier_Spend_Percentage_S2C, Incumbent_Awarded_Spend_Percentage_S2C,
       Incumbent_Unawarded_Spend_Percentage_S2C, Unincumbent_Supplier_Spend_Percentage_S2C,
       Unincumbent_Awarded_Spend_Percentage_S2C, Unincumbent_Unawarded_Spend_Percentage_S2C
FROM s2c_block
