"""Readers for the ledger's text exports, its typed feed and uploads from previous runs."""
