"""Text preprocessing for language model training: cleaning, deduplication, tokenization, packing and sharding.

The operators take and return DataFrames; `queries` applies each to a folder of tables. Nothing else
in the library depends on this package.
"""
