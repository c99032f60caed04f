WITH RECURSIVE nodes AS (
  SELECT ORG_NAME AS name FROM org_aliases WHERE ORG_NAME IS NOT NULL
  UNION SELECT ORG_NAME_VARIATION FROM org_aliases WHERE ORG_NAME_VARIATION IS NOT NULL),
links AS (
  SELECT ORG_NAME AS a, ORG_NAME_VARIATION AS b FROM org_aliases WHERE ORG_NAME IS NOT NULL AND ORG_NAME_VARIATION IS NOT NULL
  UNION SELECT ORG_NAME_VARIATION, ORG_NAME FROM org_aliases WHERE ORG_NAME IS NOT NULL AND ORG_NAME_VARIATION IS NOT NULL),
reach(name, other) AS (
  SELECT name, name FROM nodes
  UNION
  SELECT r.name, l.b FROM reach r JOIN links l ON l.a = r.other)
SELECT name, min(other) AS cluster, count(DISTINCT other) AS cluster_size FROM reach GROUP BY name
