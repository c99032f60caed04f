po_base AS (
  SELECT *,
         coalesce(LINE_CURRENCY IS NOT NULL AND LINE_CURRENCY NOT IN ('', 'USD') AND Value_PO > 0, false) AS eligible,
         CAST(last_day(PO_CREATED_DATE) AS TIMESTAMP) + (PO_CREATED_DATE - date_trunc('day', PO_CREATED_DATE)) AS cutoff
  FROM po_lines),
po_keys AS (SELECT DISTINCT LINE_CURRENCY, cutoff FROM po_base WHERE eligible),
po_candidates AS (
  SELECT k.LINE_CURRENCY, k.cutoff, r.EFFDT, r.RATE_MULT,
         row_number() OVER (PARTITION BY k.LINE_CURRENCY, k.cutoff
                            ORDER BY r.EFFDT DESC, r.RATE_MULT DESC NULLS LAST) AS rn
  FROM po_keys k JOIN fx_rates r
    ON r.FROM_CUR = k.LINE_CURRENCY AND r.EFFDT IS NOT NULL AND (k.cutoff IS NULL OR r.EFFDT <= k.cutoff)),
po_chosen AS (SELECT LINE_CURRENCY, cutoff, EFFDT, RATE_MULT FROM po_candidates WHERE rn = 1),
po_conv AS (
  SELECT p.ClientID, p.PO_Number, p.Supplier_Name_Original, p.Region, p.Country, p.Practice, p.Category,
         p.Subcategory, p.PO_CREATED_DATE, p.LINE_CURRENCY, CAST(p.Value_PO AS DOUBLE) AS Value_PO, p.PO_Date,
         p.eligible, p.cutoff, p.Value_PO AS value_exact,
         CASE WHEN p.eligible THEN c.EFFDT END AS effective_at,
         CASE WHEN p.eligible THEN CASE WHEN c.EFFDT IS NOT NULL THEN CAST(c.RATE_MULT AS DOUBLE) ELSE CAST(0 AS DOUBLE) END END AS rate_multiplier,
         CASE WHEN p.eligible THEN CASE WHEN c.EFFDT IS NOT NULL THEN CAST(p.Value_PO AS DOUBLE) * CAST(c.RATE_MULT AS DOUBLE) ELSE CAST(0 AS DOUBLE) END END AS Value_PO_converted
  FROM po_base p LEFT JOIN po_chosen c
    ON p.eligible AND c.LINE_CURRENCY = p.LINE_CURRENCY AND c.cutoff IS NOT DISTINCT FROM p.cutoff),
po_usd AS (SELECT *, coalesce(Value_PO_converted, Value_PO) AS Value_PO_USD FROM po_conv)
