kept AS (
    SELECT d.* FROM dedup d
    WHERE EXISTS (SELECT 1 FROM periodic p WHERE p.cik = d.cik AND p.form = '10-K' AND p.accession = d.accession)
      AND EXISTS (SELECT 1 FROM periodic p WHERE p.cik = d.cik AND p.form = '10-K' AND p.report_date = d.period_end)
)
