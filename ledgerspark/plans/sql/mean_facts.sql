WITH {filings}, {facts}, {annual}
SELECT cik, concept, period_end, round(avg(value), 6) AS value, count(*) AS n FROM kept GROUP BY ALL
