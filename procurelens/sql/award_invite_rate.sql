-- with: blocks
SELECT * FROM award_block
