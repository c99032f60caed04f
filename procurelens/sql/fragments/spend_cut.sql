-- with: qualified
spend_weights AS (
  SELECT Supplier_Name_Normalized AS k, coalesce(sum(amount), 0) AS w
  FROM qualified GROUP BY Supplier_Name_Normalized),
spend_grand AS (SELECT coalesce(sum(amount), 0) AS g FROM qualified),
spend_units AS (
  SELECT k, w, CAST(round_even(CAST(w AS DOUBLE) / NULLIF(CAST(g AS DOUBLE), 0) * 100 * 10000, 0) AS BIGINT) AS u,
         CAST(round_even(CAST(w AS DOUBLE) / NULLIF(CAST(g AS DOUBLE), 0) * 100 * 1, 0) AS BIGINT) AS u0
  FROM spend_weights, spend_grand WHERE k IS NOT NULL),
spend_cut AS (
  SELECT k, w, CAST(u AS DOUBLE) / 10000 AS share,
         CAST(sum(u) OVER (ORDER BY w DESC, k ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / 10000 AS running_share,
         coalesce(u > 0 AND sum(u) OVER (ORDER BY w DESC, k ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) <= 900000, false) AS kept,
         CAST(u0 AS DOUBLE) AS share0,
         coalesce(u0 > 0 AND sum(u0) OVER (ORDER BY w DESC, k ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) <= 90, false) AS kept0
  FROM spend_units)
