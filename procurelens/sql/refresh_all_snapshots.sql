-- with: spend_curated, po_curated, pr_curated, s2c_curated, name_rules
SELECT 'spend' AS target, count(*) AS rows FROM spend_curated
UNION ALL SELECT 'po', count(*) FROM po_curated
UNION ALL SELECT 'pr', count(*) FROM pr_curated
UNION ALL SELECT 's2c', count(*) FROM s2c_curated
UNION ALL
SELECT 'scorecard', count(*) FROM spine s
JOIN name_rules r ON r.name = CASE WHEN s.Supplier_Name_Normalized = '' THEN 'UNKNOWN' ELSE s.Supplier_Name_Normalized END
WHERE s.Supplier_Name_Normalized IS NOT NULL AND r.reason IS NULL
