WITH {dated_facts},
periods AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY cik, concept, unit, period_start, period_end
                                     ORDER BY filed DESC NULLS LAST, item_pos DESC) AS rn
        FROM dated WHERE period_start <= period_end) WHERE rn = 1
),
reported AS (SELECT * FROM periods WHERE period_end - period_start + 1 BETWEEN 61 AND 121),
derived AS (
    SELECT l.cik, l.concept, l.unit, s.period_end + 1 AS period_start, l.period_end, l.value - s.value AS value,
           row_number() OVER (PARTITION BY l.cik, l.concept, l.unit, s.period_end, l.period_end
                              ORDER BY l.period_start DESC) AS rn
    FROM periods l JOIN periods s USING (cik, concept, unit, period_start)
    WHERE l.period_end - s.period_end BETWEEN 61 AND 121 AND regexp_full_match(l.unit, '[A-Z]{3}')
)
SELECT cik, concept, unit, period_start, period_end, value, 'reported' AS basis FROM reported
UNION ALL
SELECT cik, concept, unit, period_start, period_end, value, 'derived' FROM derived d
WHERE rn = 1 AND NOT EXISTS (
    SELECT 1 FROM reported r WHERE r.cik = d.cik AND r.concept = d.concept AND r.unit = d.unit
        AND r.period_start = d.period_start AND r.period_end = d.period_end)
