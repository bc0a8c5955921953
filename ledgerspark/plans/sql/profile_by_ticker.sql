WITH directory AS (
    SELECT ticker, printf('%010d', cik_str) AS cik
    FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY entry_pos DESC) AS rn FROM ticker_entries)
    WHERE rn = 1)
SELECT r.request_id, d.cik, s.name, s.sic, s.fiscal_year_end, s.state_of_incorporation
FROM ticker_requests r
LEFT JOIN directory d ON d.ticker = upper(r.ticker)
LEFT JOIN submissions s ON s.cik = d.cik
