-- with: blocks
SELECT * FROM po_block
