dated AS (
    SELECT printf('%010d', cik) AS cik, entity_name, concept, unit, item_pos, "start" AS start_text,
           CAST(try_strptime("start", '%Y-%m-%d') AS DATE) AS period_start,
           CAST(try_strptime("end", '%Y-%m-%d') AS DATE) AS period_end,
           CAST(try_strptime(filed, '%Y-%m-%d') AS DATE) AS filed,
           val AS value, replace(accn, '-', '') AS accession
    FROM xbrl_facts WHERE taxonomy = 'us-gaap'
)
