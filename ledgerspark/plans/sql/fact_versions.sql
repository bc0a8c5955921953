WITH {dated_facts},
daily AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY cik, concept, unit, period_start, period_end, filed
                                     ORDER BY item_pos DESC) AS rn
        FROM dated WHERE filed IS NOT NULL) WHERE rn = 1
),
marked AS (
    SELECT *, lag(filed) OVER fact AS earlier, lag(value) OVER fact AS value_before
    FROM daily WINDOW fact AS (PARTITION BY cik, concept, unit, period_start, period_end ORDER BY filed)
)
SELECT cik, concept, unit, period_start, period_end, row_number() OVER fact AS version, value, accession,
       filed AS known_from, lead(filed) OVER fact AS known_to
FROM marked WHERE earlier IS NULL OR value IS DISTINCT FROM value_before
WINDOW fact AS (PARTITION BY cik, concept, unit, period_start, period_end ORDER BY filed)
