po_weights AS (
  SELECT Supplier_Name_Original AS k, count(*) AS w FROM po_lines
  WHERE Supplier_Name_Original IS NOT NULL GROUP BY Supplier_Name_Original),
po_grand AS (SELECT sum(w) AS g FROM po_weights),
po_units AS (
  SELECT k, w, CAST(round_even(CAST(w AS DOUBLE) / NULLIF(CAST(g AS DOUBLE), 0) * 100 * 10000, 0) AS BIGINT) AS u
  FROM po_weights, po_grand),
po_cut AS (
  SELECT k, w, CAST(u AS DOUBLE) / 10000 AS share,
         CAST(sum(u) OVER (ORDER BY w DESC, k ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / 10000 AS running_share,
         coalesce(u > 0 AND sum(u) OVER (ORDER BY w DESC, k ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) <= 900000, false) AS kept
  FROM po_units)
