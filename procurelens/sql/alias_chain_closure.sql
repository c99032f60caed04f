WITH RECURSIVE edges AS (
  SELECT DISTINCT ORG_NAME_VARIATION AS src, ORG_NAME AS dst FROM org_aliases
  WHERE ORG_NAME IS NOT NULL AND ORG_NAME_VARIATION IS NOT NULL AND ORG_NAME <> ORG_NAME_VARIATION),
limits AS (SELECT count(*) + 1 AS n FROM edges),
walk(start, node, hops) AS (
  SELECT src, dst, 1 FROM edges
  UNION
  SELECT w.start, e.dst, w.hops + 1 FROM walk w JOIN edges e ON e.src = w.node
  WHERE w.hops < (SELECT n FROM limits))
SELECT start AS variation, node AS terminal_name, CAST(min(hops) AS BIGINT) AS hops
FROM walk WHERE node NOT IN (SELECT src FROM edges)
GROUP BY start, node
