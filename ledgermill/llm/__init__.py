"""Training data preparation for language models: filtering, deduplication, tokenization and layout.

The operators take and return DataFrames; ``jobs`` applies each one to a folder of tables. Nothing
else in the library depends on this package.
"""
