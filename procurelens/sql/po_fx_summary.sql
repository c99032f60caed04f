-- with: po_conv
SELECT LINE_CURRENCY, count(*) AS lines, count(*) FILTER (WHERE eligible) AS eligible_lines,
       count(*) FILTER (WHERE eligible AND effective_at IS NOT NULL) AS rated_lines,
       count(*) FILTER (WHERE eligible AND effective_at IS NULL) AS unrated_lines,
       CAST(coalesce(sum(value_exact), 0) AS DOUBLE) AS value_original,
       CAST(coalesce(sum(CAST(Value_PO_USD AS DECIMAL(38, 9))), 0) AS DOUBLE) AS value_usd
FROM po_usd GROUP BY LINE_CURRENCY
