SELECT * EXCLUDE (extracted_at) REPLACE (
    coalesce(freight::DOUBLE, 0) AS freight,
    upper(replace(trim(ship_country, ' '), 'ß', 'ss')) AS ship_country
)
FROM order_headers
QUALIFY row_number() OVER (PARTITION BY load_date, order_id ORDER BY extracted_at DESC) = 1
