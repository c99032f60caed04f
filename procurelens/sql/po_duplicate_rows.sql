SELECT ClientID, PO_Number, Supplier_Name_Original, Region, Country, Practice, Category, Subcategory,
       PO_CREATED_DATE, LINE_CURRENCY, Value_PO, PO_Date, count(*) AS copies
FROM po_lines GROUP BY ALL HAVING count(*) >= 2
