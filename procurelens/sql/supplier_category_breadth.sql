-- with: spine
SELECT Supplier_Name_Normalized, count(*) AS grain_rows,
       count(DISTINCT Practice) FILTER (WHERE Practice <> 'UNAVAILABLE') AS practice_count,
       count(DISTINCT Category) FILTER (WHERE Category <> 'UNAVAILABLE') AS category_count,
       count(DISTINCT Subcategory) FILTER (WHERE Subcategory <> 'UNAVAILABLE') AS subcategory_count,
       count(DISTINCT Region) FILTER (WHERE Region <> 'UNAVAILABLE') AS region_count,
       count(DISTINCT Country) FILTER (WHERE Country <> 'UNAVAILABLE') AS country_count
FROM spine WHERE Supplier_Name_Normalized IS NOT NULL
GROUP BY Supplier_Name_Normalized
