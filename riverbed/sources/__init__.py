"""Readers for feeds, landed files, message topics and databases."""
