"""Readers for the raw feeds and logs, the catalog helpers, and storage of the analytical table."""
