WITH {filings}
SELECT cik, form, filing_pos, report_date, accession FROM periodic
