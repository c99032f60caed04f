-- with: po_conv
SELECT LINE_CURRENCY, count(*) AS rated_lines,
       count(*) FILTER (WHERE effective_at > PO_CREATED_DATE) AS late_rated_lines,
       max(CASE WHEN effective_at > PO_CREATED_DATE
                THEN CAST(floor((epoch_us(effective_at) - epoch_us(PO_CREATED_DATE)) / 86400000000) AS BIGINT) END) AS max_days_after
FROM po_usd
WHERE eligible AND PO_CREATED_DATE IS NOT NULL AND effective_at IS NOT NULL
GROUP BY LINE_CURRENCY
HAVING count(*) FILTER (WHERE effective_at > PO_CREATED_DATE) > 0
