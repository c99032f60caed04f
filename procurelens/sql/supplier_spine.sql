-- with: spine
SELECT * FROM spine
