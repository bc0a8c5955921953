WITH {reports}, {statement_reports},
aliases AS (
    SELECT DISTINCT statement, priority, title FROM statement_aliases
    WHERE statement IN ('balance_sheet', 'income_statement', 'cash_flow_statement')
),
matched AS (
    SELECT s.cik, s.accession, a.statement, a.priority, a.title, s.file_name,
           row_number() OVER (PARTITION BY s.cik, s.accession, a.statement ORDER BY a.priority) AS rn
    FROM statement_rows s JOIN aliases a ON a.title = s.title
)
SELECT cik, accession, statement, priority, title, file_name FROM matched WHERE rn = 1
