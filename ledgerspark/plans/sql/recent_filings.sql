WITH {filings},
ranked AS (SELECT *, row_number() OVER (PARTITION BY cik, form ORDER BY filing_pos) - 1 AS rank FROM periodic)
SELECT cik, form, filing_pos, rank, accession, report_date FROM ranked WHERE rank < 11
