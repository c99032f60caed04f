SELECT * FROM pr_headers
ORDER BY PR_Number ASC NULLS LAST, ClientID ASC NULLS LAST, Supplier_Name_Original ASC NULLS LAST,
         Supplier_Id ASC NULLS LAST, Region ASC NULLS LAST, Country ASC NULLS LAST, Practice ASC NULLS LAST,
         Category ASC NULLS LAST, Subcategory ASC NULLS LAST, Value_PR_USD ASC NULLS LAST,
         PR_Completion_Date ASC NULLS LAST
LIMIT 100
