-- with: po_conv
SELECT ClientID, PO_Number, Supplier_Name_Original, Region, Country, Practice, Category, Subcategory,
       PO_CREATED_DATE, LINE_CURRENCY, Value_PO, PO_Date, effective_at, rate_multiplier, Value_PO_converted,
       Value_PO_USD
FROM po_usd
