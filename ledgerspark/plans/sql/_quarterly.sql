qkept AS (
    SELECT d.* FROM dedup d
    WHERE EXISTS (SELECT 1 FROM periodic p WHERE p.cik = d.cik AND p.form = '10-Q' AND p.accession = d.accession)
      AND EXISTS (SELECT 1 FROM periodic p WHERE p.cik = d.cik AND p.form = '10-Q' AND p.report_date = d.period_end)
),
qlast AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY cik, concept, period_end ORDER BY unit_pos DESC, item_pos DESC) AS rn
        FROM qkept) WHERE rn = 1)
