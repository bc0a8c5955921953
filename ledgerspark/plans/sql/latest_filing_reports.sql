WITH {filings}, {reports}, {statement_reports},
latest AS (
    SELECT cik, form, accession FROM periodic p
    WHERE filing_pos = (SELECT min(filing_pos) FROM periodic q WHERE q.cik = p.cik AND q.form = p.form)
)
SELECT l.cik, l.form, l.accession, s.title, s.long_name, s.file_name
FROM latest l JOIN statement_rows s ON s.cik = l.cik AND s.accession = l.accession
