SELECT printf('%010d', cik) AS cik, concept, unit, unit_pos, item_pos,
       CAST(try_strptime("start", '%Y-%m-%d') AS DATE) AS period_start,
       CAST(try_strptime("end", '%Y-%m-%d') AS DATE) AS period_end,
       val AS value, replace(accn, '-', '') AS accession, fy, fp, form,
       CAST(try_strptime(filed, '%Y-%m-%d') AS DATE) AS filed, frame
FROM xbrl_facts WHERE taxonomy = 'us-gaap'
