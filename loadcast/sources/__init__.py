"""Readers and writers for input tables, feed responses, uploads and lake zones."""
