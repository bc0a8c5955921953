WITH years AS ({trailing_year}),
{dated_facts},
amounts AS (
    SELECT cik, unit, period_end, concept, value, period_start FROM years
    WHERE concept IN ('NetIncomeLoss', 'OperatingIncomeLoss', 'Revenues')
    UNION ALL
    SELECT cik, unit, period_end, concept, value, NULL FROM (
        SELECT *, row_number() OVER (PARTITION BY cik, concept, unit, period_end
                                     ORDER BY filed DESC NULLS LAST, item_pos DESC) AS rn
        FROM dated WHERE start_text IS NULL AND period_end IS NOT NULL AND regexp_full_match(unit, '[A-Z]{3}')
            AND concept IN ('Assets', 'AssetsCurrent', 'Liabilities', 'LiabilitiesCurrent', 'StockholdersEquity'))
    WHERE rn = 1
),
days AS (
    SELECT cik, unit, period_end,
           CAST(max(value) FILTER (concept = 'NetIncomeLoss') AS DOUBLE) AS income,
           CAST(max(value) FILTER (concept = 'OperatingIncomeLoss') AS DOUBLE) AS operating,
           CAST(max(value) FILTER (concept = 'Revenues') AS DOUBLE) AS revenues,
           max(period_start) FILTER (concept = 'Revenues') AS revenues_since,
           CAST(max(value) FILTER (concept = 'Assets') AS DOUBLE) AS assets,
           CAST(max(value) FILTER (concept = 'AssetsCurrent') AS DOUBLE) AS current_assets,
           CAST(max(value) FILTER (concept = 'Liabilities') AS DOUBLE) AS liabilities,
           CAST(max(value) FILTER (concept = 'LiabilitiesCurrent') AS DOUBLE) AS current_liabilities,
           CAST(max(value) FILTER (concept = 'StockholdersEquity') AS DOUBLE) AS equity
    FROM amounts GROUP BY ALL
),
ratios AS (
    SELECT d.cik, d.unit, d.period_end,
           CASE WHEN d.revenues > 0 THEN d.income / d.revenues END AS net_margin,
           CASE WHEN d.revenues > 0 THEN d.operating / d.revenues END AS operating_margin,
           CASE WHEN d.assets > 0 THEN d.income / d.assets END AS return_on_assets,
           CASE WHEN d.equity > 0 THEN d.income / d.equity END AS return_on_equity,
           CASE WHEN d.current_liabilities > 0 THEN d.current_assets / d.current_liabilities END AS current_ratio,
           CASE WHEN d.assets > 0 THEN d.liabilities / d.assets END AS debt_ratio,
           CASE WHEN e.revenues > 0 THEN d.revenues / e.revenues - 1 END AS revenue_growth
    FROM days d LEFT JOIN days e ON e.cik = d.cik AND e.unit = d.unit AND e.period_end = d.revenues_since - 1
)
SELECT * FROM ratios
WHERE coalesce(net_margin, operating_margin, return_on_assets, return_on_equity, current_ratio, debt_ratio,
               revenue_growth) IS NOT NULL
