"""Readers and writers: documents, JSON drops, snapshot histories, requests."""
