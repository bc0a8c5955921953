flat AS (
    SELECT printf('%010d', cik) AS cik, concept, unit, unit_pos, item_pos,
           CAST(try_strptime("start", '%Y-%m-%d') AS DATE) AS period_start,
           CAST(try_strptime("end", '%Y-%m-%d') AS DATE) AS period_end,
           val AS value, replace(accn, '-', '') AS accession, form
    FROM xbrl_facts WHERE taxonomy = 'us-gaap'
),
dedup AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY cik, concept, period_end, value ORDER BY unit_pos, item_pos) AS rn
        FROM flat) WHERE rn = 1
),
labels AS (
    SELECT printf('%010d', cik) AS cik, concept, max(label) AS label
    FROM xbrl_facts WHERE taxonomy = 'us-gaap' GROUP BY ALL
)
