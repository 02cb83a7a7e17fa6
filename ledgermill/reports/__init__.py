"""Ledger reports that return a DataFrame without writing any output.

Each module has two kinds of public function. Transformations are named with a verb, take DataFrames
and can be composed. Entry points are named after their result, take ``(spark, data_dir)`` and read
the input tables for those transformations.
"""
