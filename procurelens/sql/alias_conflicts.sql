-- with: aliases_clean
SELECT ORG_NAME_VARIATION, count(DISTINCT ORG_NAME) AS canonical_names, count(*) AS alias_rows
FROM aliases_clean GROUP BY ORG_NAME_VARIATION HAVING count(DISTINCT ORG_NAME) >= 2
