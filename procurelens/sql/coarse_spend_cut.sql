-- with: spend_cut
SELECT q.Client_ID, q.Supplier_Name_Normalized, CAST(q.amount AS DOUBLE) AS Spend, q.Region, q.Country,
       q.Practice, q.Category, q.Subcategory
FROM qualified q JOIN spend_cut c ON q.Supplier_Name_Normalized = c.k
WHERE c.kept0
