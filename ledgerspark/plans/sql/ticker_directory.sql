SELECT ticker, printf('%010d', cik_str) AS cik, title AS name
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY entry_pos DESC) AS rn FROM ticker_entries)
WHERE rn = 1
