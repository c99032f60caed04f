-- with: aliases_clean
SELECT * FROM aliases_clean
