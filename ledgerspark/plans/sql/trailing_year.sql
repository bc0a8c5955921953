WITH quarters AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY cik, concept, unit, period_end ORDER BY period_start DESC) AS rn
        FROM ({discrete_quarters}) WHERE regexp_full_match(unit, '[A-Z]{3}')) WHERE rn = 1
)
SELECT a.cik, a.concept, a.unit, d.period_start, a.period_end, a.value + b.value + c.value + d.value AS value,
       CAST((a.basis = 'derived')::INT + (b.basis = 'derived')::INT + (c.basis = 'derived')::INT
            + (d.basis = 'derived')::INT AS INT) AS derived
FROM quarters a
JOIN quarters b ON (b.cik, b.concept, b.unit, b.period_end) = (a.cik, a.concept, a.unit, a.period_start - 1)
JOIN quarters c ON (c.cik, c.concept, c.unit, c.period_end) = (a.cik, a.concept, a.unit, b.period_start - 1)
JOIN quarters d ON (d.cik, d.concept, d.unit, d.period_end) = (a.cik, a.concept, a.unit, c.period_start - 1)
