qualified AS (
  SELECT CAST(CUSTOMER_PARTY_ID AS VARCHAR) AS Client_ID,
         NORMALIZED_SUPPLIER_NAME AS Supplier_Name_Normalized,
         CASE WHEN regexp_full_match(trim(TOTAL_SPEND), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(trim(TOTAL_SPEND) AS DECIMAL(38, 9)) END AS amount,
         LOCATION_REGION AS Region, LOCATION_COUNTRY AS Country, PRACTICE_L1_2022 AS Practice,
         CATEGORY_L2_2022 AS Category, SUBCATEGORY_L3_2022 AS Subcategory
  FROM invoice_spend
  WHERE FLAG_AID_STATUS = 'Pass' AND FLAG_PRIORITY = 'Priority'
    AND FLAG_REMOVED_CLIENTS = 'Retained' AND FLAG_SPEND_LEGIT = 'Legitimate')
