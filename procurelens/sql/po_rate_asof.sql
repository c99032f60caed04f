-- with: po_conv
SELECT k.LINE_CURRENCY, k.cutoff, c.EFFDT AS effective_at, CAST(c.RATE_MULT AS DOUBLE) AS rate_multiplier
FROM po_keys k LEFT JOIN po_chosen c
  ON c.LINE_CURRENCY = k.LINE_CURRENCY AND c.cutoff IS NOT DISTINCT FROM k.cutoff
