-- with: s2c_curated
SELECT * FROM s2c_curated
