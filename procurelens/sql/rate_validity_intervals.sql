WITH per_date AS (
  SELECT FROM_CUR, EFFDT, max(RATE_MULT) AS RATE_MULT FROM fx_rates
  WHERE EFFDT IS NOT NULL GROUP BY FROM_CUR, EFFDT)
SELECT a.FROM_CUR, a.EFFDT,
       (SELECT min(b.EFFDT) FROM per_date b WHERE b.FROM_CUR = a.FROM_CUR AND b.EFFDT > a.EFFDT) AS valid_to,
       a.RATE_MULT
FROM per_date a
