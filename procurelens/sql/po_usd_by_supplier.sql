-- with: po_conv, aliases_clean
SELECT coalesce(a.ORG_NAME, p.Supplier_Name_Original) AS Supplier_Name_Normalized,
       count(DISTINCT p.PO_Number) AS po_count, count(*) AS lines,
       CAST(coalesce(sum(CAST(p.Value_PO_USD AS DECIMAL(38, 9))), 0) AS DOUBLE) AS value_usd
FROM po_usd p LEFT JOIN aliases_clean a ON a.ORG_NAME_VARIATION = p.Supplier_Name_Original
WHERE p.Supplier_Name_Original IS NOT NULL
GROUP BY 1
