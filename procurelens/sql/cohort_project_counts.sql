-- with: blocks
SELECT Supplier_Name_Normalized, Practice, Category, Subcategory, Region, Country, Incumbent_Projects_Num_S2C,
       Incumbent_Awarded_Projects_Num_S2C, Incumbent_Unawarded_Projects_Num_S2C,
       Unincumbent_Invited_Projects_Num_S2C, Unincumbent_Projects_Num_S2C,
       Unincumbent_Awarded_Projects_Num_S2C, Unincumbent_Unwarded_Projects_Num_S2C
FROM s2c_block
