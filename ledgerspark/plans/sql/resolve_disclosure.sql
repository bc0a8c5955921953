WITH {reports},
last_per_title AS (
    SELECT cik, accession, title, file_name FROM (
        SELECT *, row_number() OVER (PARTITION BY cik, accession, title ORDER BY report_pos DESC) AS rn
        FROM report_rows WHERE title IS NOT NULL)
    WHERE rn = 1 AND file_name <> ''
),
aliases AS (
    SELECT DISTINCT statement, priority, title FROM statement_aliases WHERE statement IN ('revenue', 'segment')
),
matched AS (
    SELECT r.cik, r.accession, a.statement, a.priority, a.title, r.file_name,
           row_number() OVER (PARTITION BY r.cik, r.accession, a.statement ORDER BY a.priority) AS rn
    FROM last_per_title r JOIN aliases a ON a.title = r.title
)
SELECT cik, accession, statement, priority, title, file_name FROM matched WHERE rn = 1
