-- Company ids, names and descriptions after a ';'-separated round trip: '' reads back as NULL.
SELECT company_id, nullif(name, '') AS name, nullif(description, '') AS description FROM companies
