"""Iterative graph algorithms built on joins and aggregations, checkpointed at each iteration."""
