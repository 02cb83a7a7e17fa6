"""Reports, ETL jobs and models for a public ledger, built on Spark DataFrames."""

__version__ = "0.1.0"
