"""Structured Streaming jobs over arriving bulk-download lines."""
