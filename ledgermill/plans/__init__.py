"""End-to-end batch jobs that read inputs, transform them, and write and return the results.

Every job takes ``(spark, data_dir)`` and an optional ``output_dir``, which defaults to a new
directory under the cluster's checkpoint directory.
"""
