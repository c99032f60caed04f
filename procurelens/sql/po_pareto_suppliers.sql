-- with: po_cut
SELECT k AS Supplier_Name_Original, w AS po_rows, share, running_share, kept FROM po_cut
