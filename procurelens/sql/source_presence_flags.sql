-- with: spine
WITH mentioned AS (
  SELECT l.list_name, coalesce(a.ORG_NAME, l.Supplier_Name) AS name
  FROM supplier_lists l LEFT JOIN aliases_clean a ON a.ORG_NAME_VARIATION = l.Supplier_Name)
SELECT n.Supplier_Name_Normalized,
       EXISTS (SELECT 1 FROM mentioned m WHERE m.name = n.Supplier_Name_Normalized AND m.list_name = 'S2C') AS is_in_S2C,
       EXISTS (SELECT 1 FROM mentioned m WHERE m.name = n.Supplier_Name_Normalized AND m.list_name = 'Spend') AS is_in_Spend,
       EXISTS (SELECT 1 FROM mentioned m WHERE m.name = n.Supplier_Name_Normalized AND m.list_name = 'P2PPO') AS is_in_P2PPO,
       EXISTS (SELECT 1 FROM mentioned m WHERE m.name = n.Supplier_Name_Normalized AND m.list_name = 'P2PPR') AS is_in_P2PPR
FROM (SELECT DISTINCT Supplier_Name_Normalized FROM spine WHERE Supplier_Name_Normalized IS NOT NULL) n
