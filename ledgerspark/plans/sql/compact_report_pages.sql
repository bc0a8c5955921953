SELECT cik, accession, file_name, first(content) AS content FROM report_pages GROUP BY cik, accession, file_name
