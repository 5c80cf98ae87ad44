"""Streaming ingestion and live reports over claims arriving as files."""
