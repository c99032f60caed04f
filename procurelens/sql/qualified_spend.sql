-- with: qualified
SELECT Client_ID, Supplier_Name_Normalized, CAST(amount AS DOUBLE) AS Spend,
       Region, Country, Practice, Category, Subcategory
FROM qualified
