"""Readers: stored tables, raw CSV uploads, JSON metadata and flow snapshots."""
