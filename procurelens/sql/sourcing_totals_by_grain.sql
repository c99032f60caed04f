-- with: blocks
SELECT Supplier_Name_Normalized, Practice, Category, Subcategory, Region, Country, Number_of_projects_S2C,
       Number_of_clients_projects_exec_S2C, Total_Spend_S2C, Total_Addressable_Spend_S2C, Total_Savings_S2C,
       Percentage_Savings_S2C, Average_Spend_Per_Project_S2C, Average_Addressable_Spend_Per_Project_S2C
FROM s2c_block
