WITH lens AS (
    SELECT cik,
           coalesce(len(recent.accession_number), 0) AS n_accession,
           coalesce(len(recent.form), 0) AS n_form,
           coalesce(len(recent.report_date), 0) AS n_report_date,
           coalesce(len(recent.filing_date), 0) AS n_filing_date,
           coalesce(len(recent.primary_document), 0) AS n_primary_document
    FROM submissions)
SELECT * FROM lens
WHERE NOT (n_form = n_accession AND n_report_date = n_accession AND n_filing_date = n_accession
           AND n_primary_document = n_accession)
