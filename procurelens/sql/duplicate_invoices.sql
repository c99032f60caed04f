-- with: aliases_clean
WITH booked AS (
  SELECT DISTINCT Invoice_ID, ClientID, lower(regexp_replace(Invoice_Number, '[^0-9A-Za-z]', '', 'g')) AS number,
         coalesce(nullif(Invoice_Currency, ''), 'USD') AS Currency, Invoice_Amount,
         coalesce(ORG_NAME, Supplier_Name_Original) AS supplier
  FROM supplier_invoices LEFT JOIN aliases_clean ON ORG_NAME_VARIATION = Supplier_Name_Original
  WHERE ClientID IS NOT NULL AND Supplier_Name_Original <> '' AND Invoice_Amount > 0)
SELECT b.Invoice_ID, b.ClientID, b.number, b.Currency, b.Invoice_Amount, min(a.Invoice_ID) AS duplicate_of
FROM booked b JOIN booked a USING (ClientID, number, Currency, Invoice_Amount, supplier)
WHERE a.Invoice_ID < b.Invoice_ID AND b.number <> ''
GROUP BY ALL
