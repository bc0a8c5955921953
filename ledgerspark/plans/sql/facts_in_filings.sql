WITH {filings}, {facts},
forms AS (SELECT * FROM (VALUES ('10-K'), ('10-Q')) t(form_filter))
SELECT f.form_filter, d.cik, d.concept, d.unit, d.unit_pos, d.item_pos, d.period_start, d.period_end,
       d.value, d.accession
FROM dedup d, forms f
WHERE EXISTS (SELECT 1 FROM periodic p WHERE p.cik = d.cik AND p.form = f.form_filter AND p.accession = d.accession)
  AND EXISTS (SELECT 1 FROM periodic p WHERE p.cik = d.cik AND p.form = f.form_filter AND p.report_date = d.period_end)
