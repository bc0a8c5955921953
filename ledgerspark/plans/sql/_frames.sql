middles AS (
    SELECT *, period_end - period_start + 1 AS days,
           period_start + CAST(floor((period_end - period_start) / 2) AS INTEGER) AS middle
    FROM dated
),
quarter_ends AS (
    SELECT CAST(d - INTERVAL 1 DAY AS DATE) AS quarter_end
    FROM generate_series(TIMESTAMP '1900-01-01', TIMESTAMP '2100-01-01', INTERVAL 3 MONTH) AS s(d)
),
instants AS (
    SELECT period_end, arg_min(quarter_end, (abs(quarter_end - period_end), quarter_end)) AS nearest
    FROM (SELECT DISTINCT period_end FROM dated WHERE start_text IS NULL AND period_end IS NOT NULL)
    JOIN quarter_ends ON quarter_end BETWEEN period_end - 100 AND period_end + 100
    GROUP BY period_end
),
framed AS (
    SELECT m.*, CASE
        WHEN start_text IS NULL THEN 'CY' || year(nearest) || 'Q' || quarter(nearest) || 'I'
        WHEN days BETWEEN 335 AND 395 THEN 'CY' || year(middle)
        WHEN days BETWEEN 61 AND 121 THEN 'CY' || year(middle) || 'Q' || quarter(middle) END AS frame
    FROM middles m LEFT JOIN instants USING (period_end)
),
frames AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY concept, unit, frame, cik
                                     ORDER BY filed DESC NULLS LAST, item_pos DESC) AS rn
        FROM framed WHERE frame IS NOT NULL) WHERE rn = 1
)
