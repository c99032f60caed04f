SELECT FROM_CUR, EFFDT, RATE_MULT FROM (
  SELECT *, row_number() OVER (PARTITION BY FROM_CUR ORDER BY EFFDT DESC, RATE_MULT DESC NULLS LAST) AS rn
  FROM fx_rates WHERE EFFDT IS NOT NULL)
WHERE rn = 1
