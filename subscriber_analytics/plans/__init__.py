"""Composite jobs: ingest, staging copies, mart builds and full runs."""
