SELECT DISTINCT * FROM po_lines
