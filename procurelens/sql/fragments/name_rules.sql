-- with: spine
spine_names AS (
  SELECT DISTINCT CASE WHEN Supplier_Name_Normalized = '' THEN 'UNKNOWN' ELSE Supplier_Name_Normalized END AS name
  FROM spine WHERE Supplier_Name_Normalized IS NOT NULL),
name_rules AS (
  SELECT name,
         CASE WHEN regexp_matches(name, '(?i)(training supplier|generic supplier|test supplier|testing supplier|various supplier|consulting supplier|dummy)') THEN 'placeholder'
              WHEN regexp_matches(name, '[^a-zA-Z\t\n\v\f\r\x{1C}-\x{1F}\x{85}\p{Z}]') THEN 'characters' END AS reason
  FROM spine_names)
