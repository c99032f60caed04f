-- with: qualified
SELECT Supplier_Name_Normalized, count(*) AS invoice_rows, count(amount) AS parsed_rows,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) AS total_spend
FROM qualified WHERE Supplier_Name_Normalized IS NOT NULL
GROUP BY Supplier_Name_Normalized
