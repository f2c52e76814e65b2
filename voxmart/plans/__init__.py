"""Batch jobs: ingestion, warehouse loads and review table maintenance."""
