"""Readers of the dump tables and the stored forms of indexes and rankings."""
