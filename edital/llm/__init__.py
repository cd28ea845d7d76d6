"""Preparing text, vectors, pages and conversations for training language models."""
