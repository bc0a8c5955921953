WITH {filings},
versions AS (
    SELECT *, period_end - period_start + 1 AS days FROM ({fact_versions})
),
spans AS (
    SELECT *, CASE WHEN period_start IS NULL THEN 'instant' WHEN days BETWEEN 61 AND 121 THEN 'quarter'
                   WHEN days BETWEEN 335 AND 395 THEN 'year' END AS span
    FROM versions
),
known AS (
    SELECT p.cik, p.filing_pos, p.accession, p.filing_date, v.concept, v.unit, v.span, v.period_start, v.period_end,
           v.value, v.accession AS fact_accession, v.known_from,
           row_number() OVER (PARTITION BY p.cik, p.filing_pos, v.concept, v.unit, v.span
                              ORDER BY v.period_end DESC, v.period_start DESC) AS rn
    FROM periodic p JOIN spans v ON v.cik = p.cik AND v.known_from <= p.filing_date
        AND (v.known_to IS NULL OR v.known_to > p.filing_date) AND v.period_end <= p.filing_date
    WHERE v.span IS NOT NULL
)
SELECT * EXCLUDE (rn) FROM known WHERE rn = 1
