statement_rows AS (
    SELECT cik, accession, title, report_pos, long_name, file_name FROM (
        SELECT *, row_number() OVER (PARTITION BY cik, accession, title ORDER BY report_pos DESC) AS rn
        FROM report_rows
        WHERE title IS NOT NULL AND long_name IS NOT NULL AND file_name <> ''
          AND contains(long_name, 'Statement'))
    WHERE rn = 1
)
