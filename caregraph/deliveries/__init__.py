"""Validation, ingestion and loading of the incremental CSV deliveries that follow the initial export."""
