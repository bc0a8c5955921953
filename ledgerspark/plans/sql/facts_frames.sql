WITH {dated_facts}, {frames}
SELECT concept, unit, frame, cik, entity_name, period_start, period_end, value, accession FROM frames
