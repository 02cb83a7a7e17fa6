"""Fitted models. Models with evaluation metrics write them as JSON to a new run directory."""
