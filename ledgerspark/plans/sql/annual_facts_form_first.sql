WITH {filings}, {facts},
passed AS (
    SELECT f.* FROM flat f
    WHERE EXISTS (SELECT 1 FROM periodic p WHERE p.cik = f.cik AND p.form = '10-K' AND p.accession = f.accession)
      AND EXISTS (SELECT 1 FROM periodic p WHERE p.cik = f.cik AND p.form = '10-K' AND p.report_date = f.period_end)
),
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY cik, concept, period_end, value ORDER BY unit_pos, item_pos) AS rn
        FROM passed) WHERE rn = 1),
means AS (SELECT cik, concept, period_end, round(avg(value), 6) AS value FROM kept GROUP BY ALL)
SELECT m.cik, m.concept, coalesce(l.label, m.concept) AS label, m.period_end, m.value
FROM means m LEFT JOIN labels l USING (cik, concept)
