SELECT * FROM invoice_spend
WHERE TOTAL_SPEND IS NOT NULL
  AND NOT regexp_full_match(trim(TOTAL_SPEND), '[+-]?[0-9]+(\.[0-9]+)?')
