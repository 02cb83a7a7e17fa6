"""Job storage: checkpoints, run directories and versioned tables.

Results are never overwritten or deleted. New data is written to a new directory and committed by
creating a marker file, which is atomic on both object stores and file systems.
"""
