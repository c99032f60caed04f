-- with: pr_cut
SELECT k AS Supplier_Name_Original, w AS pr_rows, share, running_share, kept FROM pr_cut
