WITH directory AS (
    SELECT ticker, printf('%010d', cik_str) AS cik
    FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY entry_pos DESC) AS rn FROM ticker_entries)
    WHERE rn = 1)
SELECT r.request_id, upper(r.ticker) AS ticker_norm, d.cik,
       CASE WHEN upper(r.form) IN ('10-K', '10-Q') THEN upper(r.form) END AS form_norm
FROM ticker_requests r LEFT JOIN directory d ON d.ticker = upper(r.ticker)
