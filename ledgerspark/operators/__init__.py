"""DataFrame-to-DataFrame operators over filings, facts, reports, pages and histories."""
