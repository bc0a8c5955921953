WITH {filings}, {facts}, {annual},
last AS (
    SELECT cik, concept, period_end, value FROM (
        SELECT *, row_number() OVER (PARTITION BY cik, concept, period_end ORDER BY unit_pos DESC, item_pos DESC) AS rn
        FROM kept) WHERE rn = 1)
SELECT m.cik, m.concept, coalesce(l.label, m.concept) AS label, m.period_end, m.value
FROM last m LEFT JOIN labels l USING (cik, concept)
