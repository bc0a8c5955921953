WITH {dated_facts}
SELECT cik, concept, unit, period_start, period_end,
       arg_max(value, (coalesce(filed, DATE '0001-01-01'), item_pos)) AS value,
       arg_max(accession, (coalesce(filed, DATE '0001-01-01'), item_pos)) AS accession,
       max(filed) AS filed, count(*) AS observations, count(DISTINCT value) AS distinct_values
FROM dated GROUP BY cik, concept, unit, period_start, period_end
