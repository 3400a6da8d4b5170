"""Reusable DataFrame operators: segmented scans, windows, joins, patterns,
changelogs, enrichment, sketches and metrics."""
