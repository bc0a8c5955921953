WITH {filings}, {facts}, {quarterly}
SELECT cik, concept, period_end, period_start, unit, value, accession FROM qlast
