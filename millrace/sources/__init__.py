"""Readers: raw landing tables, stored web replies, feeds, alert documents, files."""
