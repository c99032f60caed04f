-- with: blocks
SELECT * FROM spend_block
