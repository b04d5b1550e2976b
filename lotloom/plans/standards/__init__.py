"""Standard times: the expected machine and labour time per unit for each operation."""
