"""Structured Streaming jobs that read review files, feed deliveries and listing changes from landing directories."""
