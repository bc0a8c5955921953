WITH {filings}
SELECT cik, form, accession, filing_pos, report_date FROM periodic p
WHERE filing_pos = (SELECT min(filing_pos) FROM periodic q WHERE q.cik = p.cik AND q.form = p.form)
