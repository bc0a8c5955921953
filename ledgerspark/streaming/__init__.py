"""Incremental intake of newly landed pages (``page_intake``)."""
