"""Streaming ingestion and running statistics over collected notices."""
