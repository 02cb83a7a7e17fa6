"""Structured Streaming jobs over file sources.

Each job takes ``(spark, data_dir, output_dir)``, processes the files added since its last run with
that ``output_dir``, and returns its output table. Set ``every`` to a trigger interval, such as
'1 minute', to keep it running.

Data can arrive weeks late and no row may be dropped, so no job uses a watermark. State is therefore
kept in RocksDB or in the output table, not on the heap.
"""
