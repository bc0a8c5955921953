WITH {filings}
SELECT cik, filing_pos, accession, form, report_date, filing_date FROM filings
