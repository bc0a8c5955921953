summaries AS (SELECT DISTINCT cik, accession, summary_xml FROM filing_summaries),
report_lists AS (
    SELECT cik, accession,
           regexp_extract_all(summary_xml, '(?s)<Report(?:\s[^>]*)?>(.*?)</Report>', 1) AS bodies
    FROM summaries
),
report_bodies AS (
    SELECT cik, accession, CAST(i - 1 AS INTEGER) AS report_pos, bodies[i] AS body
    FROM (SELECT cik, accession, bodies, UNNEST(range(1, len(bodies) + 1)) AS i FROM report_lists)
),
report_rows AS (
    SELECT cik, accession, report_pos,
           CASE WHEN regexp_matches(body, '<ShortName[\s/>]')
                THEN lower(regexp_extract(body, '(?s)<ShortName>(.*?)</ShortName>', 1)) END AS title,
           CASE WHEN regexp_matches(body, '<LongName[\s/>]')
                THEN regexp_extract(body, '(?s)<LongName>(.*?)</LongName>', 1) END AS long_name,
           CASE WHEN regexp_matches(body, '<HtmlFileName[\s/>]')
                THEN regexp_extract(body, '(?s)<HtmlFileName>(.*?)</HtmlFileName>', 1)
                WHEN regexp_matches(body, '<XmlFileName[\s/>]')
                THEN regexp_extract(body, '(?s)<XmlFileName>(.*?)</XmlFileName>', 1)
                ELSE '' END AS file_name
    FROM report_bodies
)
