"""Scans of landed filing data: listings, submissions, facts, summaries, pages and stored files."""
