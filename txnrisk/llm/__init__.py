"""Preparing text corpora for training language models: filtering, deduplication,
tokenising and packing documents. Each module holds one operator with a function of
(spark, data_dir) that applies it to a whole table."""
