aliases_clean AS (
  SELECT ORG_NAME, ORG_NAME_VARIATION FROM org_aliases
  WHERE ORG_NAME IS NOT NULL AND ORG_NAME_VARIATION IS NOT NULL)
