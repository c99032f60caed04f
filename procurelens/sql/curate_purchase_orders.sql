-- with: po_conv, po_cut, aliases_clean
SELECT p.ClientID, p.PO_Number, p.Supplier_Name_Original,
       coalesce(a.ORG_NAME, p.Supplier_Name_Original) AS Supplier_Name_Normalized, p.Region, p.Country,
       p.PO_CREATED_DATE, p.LINE_CURRENCY, p.Value_PO, p.Value_PO_converted, p.rate_multiplier,
       p.effective_at, p.PO_Date, c.share AS PO_Count_Percentage, p.Practice, p.Category, p.Subcategory
FROM po_usd p
JOIN po_cut c ON p.Supplier_Name_Original = c.k AND c.kept
LEFT JOIN aliases_clean a ON a.ORG_NAME_VARIATION = p.Supplier_Name_Original
