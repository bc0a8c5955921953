WITH {filings},
companies AS (SELECT cik FROM ({ticker_directory}) UNION SELECT cik FROM submissions),
listed AS (SELECT DISTINCT cik, accession FROM periodic WHERE accession <> ''),
needed AS (
    SELECT 'submissions' AS kind, cik, NULL AS accession, NULL AS file_name FROM companies
    UNION ALL SELECT 'facts', cik, NULL, NULL FROM companies
    UNION ALL SELECT 'summary', cik, accession, 'FilingSummary.xml' FROM listed
    UNION ALL SELECT 'page', cik, accession, file_name FROM (
        SELECT cik, accession, file_name FROM ({resolve_statement})
        UNION SELECT cik, accession, file_name FROM ({resolve_disclosure}))
    SEMI JOIN listed USING (cik, accession)
),
landed AS (
    SELECT 'submissions' AS kind, cik, NULL AS accession, NULL AS file_name FROM submissions
    UNION ALL SELECT DISTINCT 'facts', printf('%010d', cik), NULL, NULL FROM xbrl_facts
    UNION ALL SELECT 'summary', cik, accession, 'FilingSummary.xml' FROM filing_summaries
    UNION ALL SELECT 'page', cik, accession, file_name FROM report_pages
)
SELECT * FROM needed EXCEPT SELECT * FROM landed
