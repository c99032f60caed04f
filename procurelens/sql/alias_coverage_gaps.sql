-- with: aliases_clean, tagged_names
SELECT raw_name, sourcing_rows, po_rows, pr_rows, spend_rows,
       sourcing_rows + po_rows + pr_rows + spend_rows AS total_rows
FROM name_counts
WHERE raw_name NOT IN (SELECT ORG_NAME_VARIATION FROM aliases_clean)
  AND raw_name NOT IN (SELECT ORG_NAME FROM aliases_clean)
