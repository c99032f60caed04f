-- with: name_rules
SELECT name AS Supplier_Name_Normalized, reason FROM name_rules WHERE reason IS NOT NULL
