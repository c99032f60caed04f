-- with: spine
SELECT DISTINCT Supplier_Name_Normalized,
       Supplier_Name_Normalized IN (SELECT ORG_NAME FROM aliases_clean) AS is_normalized
FROM spine WHERE Supplier_Name_Normalized IS NOT NULL
