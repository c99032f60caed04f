-- with: aliases_clean
WITH named AS (
  SELECT ProjectID, coalesce(ORG_NAME, ORIG_Supplier_Name) AS supplier,
         bool_or(coalesce(Participated_status = 1, false)) AS bids, bool_or(coalesce(Award_status = 1, false)) AS wins
  FROM sourcing_suppliers LEFT JOIN aliases_clean ON ORG_NAME_VARIATION = ORIG_Supplier_Name
  GROUP BY ALL),
bidders AS (
  SELECT * FROM named WHERE bids AND supplier <> ''
    AND NOT regexp_matches(supplier, '(?i)(training supplier|generic supplier|test supplier|testing supplier|various supplier|consulting supplier|dummy)')
    AND NOT regexp_matches(supplier, '[^a-zA-Z\t\n\v\f\r\x{1C}-\x{1F}\x{85}\p{Z}]'))
SELECT a.supplier AS supplier_a, b.supplier AS supplier_b, count(*) AS meetings,
       count(*) FILTER (a.wins AND NOT b.wins) AS a_wins, count(*) FILTER (b.wins AND NOT a.wins) AS b_wins,
       count(*) FILTER (a.wins AND b.wins) AS shared_wins
FROM bidders a JOIN bidders b ON a.ProjectID = b.ProjectID AND a.supplier < b.supplier
WHERE NOT EXISTS (SELECT 1 FROM aliases_clean x JOIN aliases_clean y USING (ORG_NAME_VARIATION)
                  WHERE x.ORG_NAME = a.supplier AND y.ORG_NAME = b.supplier)
GROUP BY ALL
