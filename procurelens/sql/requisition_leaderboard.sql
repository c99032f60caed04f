WITH counts AS (
  SELECT Supplier_Name_Original, count(PR_Number) AS supplier_pr_count FROM pr_headers
  WHERE Supplier_Name_Original IS NOT NULL GROUP BY Supplier_Name_Original)
SELECT DISTINCT h.Supplier_Name_Original AS Supplier, h.Supplier_Id, c.supplier_pr_count
FROM pr_headers h JOIN counts c ON c.Supplier_Name_Original = h.Supplier_Name_Original
