-- with: spend_cut
spend_curated AS (
  SELECT q.Client_ID, q.Supplier_Name_Normalized, CAST(q.amount AS DOUBLE) AS Spend, q.amount, q.Region,
         q.Country, q.Practice, q.Category, q.Subcategory, c.share AS Spend_Percentage
  FROM qualified q JOIN spend_cut c ON q.Supplier_Name_Normalized = c.k
  WHERE c.kept)
