SELECT * REPLACE (
    trim(company_name, ' ') AS company_name,
    trim(contact_name, ' ') AS contact_name,
    trim(city, ' ') AS city,
    coalesce(trim(region, ' '), 'N/A') AS region,
    coalesce(trim(postal_code, ' '), '') AS postal_code,
    upper(replace(trim(country, ' '), 'ß', 'ss')) AS country
)
FROM {{ current_customers }}
