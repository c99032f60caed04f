-- with: po_conv
SELECT LINE_CURRENCY, CAST(date_trunc('month', PO_CREATED_DATE) AS TIMESTAMP) AS month, count(*) AS lines,
       count(*) FILTER (WHERE effective_at IS NULL) AS unrated_lines,
       CAST(coalesce(sum(value_exact), 0) AS DOUBLE) AS value_original,
       CAST(coalesce(sum(CAST(Value_PO_USD AS DECIMAL(38, 9))), 0) AS DOUBLE) AS value_usd
FROM po_usd WHERE eligible
GROUP BY ALL
