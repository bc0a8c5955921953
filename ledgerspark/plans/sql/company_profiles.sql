SELECT cik, name, entity_type, sic, sic_description, ein, fiscal_year_end, state_of_incorporation, phone,
       tickers, exchanges, former_names, addresses
FROM submissions
