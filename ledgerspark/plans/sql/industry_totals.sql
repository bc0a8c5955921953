WITH coded AS (
    SELECT f.*, lpad(s.sic, 4, '0') AS industry
    FROM ({facts_frames}) f
    LEFT JOIN (SELECT cik, sic FROM submissions WHERE regexp_full_match(sic, '[0-9]{1,4}')) s USING (cik)
    WHERE regexp_full_match(unit, '[A-Z]{3}')
),
levels AS (
    SELECT *, 'industry' AS level, industry AS code FROM coded WHERE industry IS NOT NULL
    UNION ALL SELECT *, 'group', industry[1:3] FROM coded WHERE industry IS NOT NULL
    UNION ALL SELECT *, 'major', industry[1:2] FROM coded WHERE industry IS NOT NULL
    UNION ALL SELECT *, 'all', NULL FROM coded
)
SELECT concept, unit, frame, level, code, count(*) AS companies, sum(value) AS total
FROM levels GROUP BY ALL
