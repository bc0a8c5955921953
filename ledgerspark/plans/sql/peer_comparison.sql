WITH {dated_facts}, {frames},
shares AS (
    SELECT f.cik, s.sic_description AS industry, f.concept, f.unit, f.frame, f.value,
           CAST(f.value AS DOUBLE) / CAST(b.value AS DOUBLE) AS share
    FROM frames f
    JOIN frames b ON b.cik = f.cik AND b.unit = f.unit AND b.frame = f.frame AND b.value > 0
        AND b.concept = CASE WHEN f.frame LIKE '%I' THEN 'Assets' ELSE 'Revenues' END
    JOIN submissions s ON s.cik = f.cik AND s.sic_description <> ''
    WHERE regexp_full_match(f.unit, '[A-Z]{3}')
)
SELECT *, count(*) OVER peer AS peers, median(share) OVER peer AS peer_median
FROM shares WINDOW peer AS (PARTITION BY industry, concept, unit, frame)
