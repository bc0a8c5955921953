filings AS (
    SELECT cik, i - 1 AS filing_pos,
           replace(recent.accession_number[i], '-', '') AS accession,
           recent.form[i] AS form,
           CAST(try_strptime(recent.report_date[i], '%Y-%m-%d') AS DATE) AS report_date,
           CAST(try_strptime(recent.filing_date[i], '%Y-%m-%d') AS DATE) AS filing_date
    FROM (SELECT cik, recent, UNNEST(range(1, len(recent.accession_number) + 1)) AS i FROM submissions)
),
periodic AS (SELECT * FROM filings WHERE form IN ('10-K', '10-Q'))
