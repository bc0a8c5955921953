"""Filings analytics on Spark.

Turns landed public-company filing data (ticker listings, submission
documents, XBRL facts, filing summaries and statement pages) into fact
tables, statement histories and fiscal calendars, as DataFrame jobs that
run over every company at once.
"""

__all__ = ["session", "sources", "operators", "functions", "plans", "streaming"]
