"""Structured Streaming jobs that keep the clean table, attribution and reports current."""
