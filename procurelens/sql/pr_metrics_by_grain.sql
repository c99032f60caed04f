-- with: blocks
SELECT * FROM pr_block
