"""Streaming loads and running metrics built on micro-batches with a ledger."""
