SELECT customer_id, company_name, contact_name, address, city, region, postal_code, country
FROM {{ current_customers }}
WHERE customer_id IN (
    SELECT upper(regexp_replace(customer_id, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'))
    FROM app_events
    WHERE event_type = 'store_login'
)
