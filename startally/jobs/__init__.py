"""Batch jobs that read and write files: text reports, ingestion, exports and table maintenance."""
