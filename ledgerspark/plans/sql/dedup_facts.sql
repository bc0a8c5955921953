WITH {facts}
SELECT cik, concept, unit, unit_pos, item_pos, period_start, period_end, value, accession, form FROM dedup
