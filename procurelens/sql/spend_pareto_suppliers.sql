-- with: spend_cut
SELECT k AS Supplier_Name_Normalized, CAST(w AS DOUBLE) AS total_spend, share, running_share, kept
FROM spend_cut
