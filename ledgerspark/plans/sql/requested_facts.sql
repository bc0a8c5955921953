WITH {filings}, {facts}, {annual}, {quarterly},
means AS (SELECT cik, concept, period_end, round(avg(value), 6) AS value FROM kept GROUP BY ALL),
wanted AS (
    SELECT r.request_id, arg_max(printf('%010d', e.cik_str), e.entry_pos) AS cik, upper(r.form) AS form
    FROM ticker_requests r JOIN ticker_entries e ON e.ticker = upper(r.ticker)
    WHERE upper(r.form) IN ('10-K', '10-Q') GROUP BY ALL
),
found AS (
    SELECT '10-K' AS form, cik, concept, CAST(NULL AS DATE) AS period_start, period_end, value FROM means
    UNION ALL SELECT '10-Q', cik, concept, period_start, period_end, value FROM qlast
)
SELECT w.request_id, w.cik, w.form, f.concept, coalesce(l.label, f.concept) AS label, f.period_start, f.period_end, f.value
FROM wanted w JOIN found f USING (cik, form) LEFT JOIN labels l USING (cik, concept)
