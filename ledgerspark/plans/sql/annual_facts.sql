WITH {filings}, {facts}, {annual},
means AS (SELECT cik, concept, period_end, round(avg(value), 6) AS value FROM kept GROUP BY ALL)
SELECT m.cik, m.concept, coalesce(l.label, m.concept) AS label, m.period_end, m.value
FROM means m LEFT JOIN labels l USING (cik, concept)
