WITH {filings}, {facts}, {quarterly}
SELECT q.cik, q.concept, coalesce(l.label, q.concept) AS label, q.period_start, q.period_end, q.value
FROM qlast q LEFT JOIN labels l USING (cik, concept)
