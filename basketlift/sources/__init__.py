"""Readers of invoice tables and landed files, and writers of results."""
