WITH searches AS (
    SELECT DISTINCT coalesce(search_category, '') AS search_category, coalesce(search_text, '') AS search_text
    FROM app_events
    WHERE event_type = 'search'
)
SELECT search_category, search_text, product_id, product_name, orderable
FROM searches
JOIN {{ storefront_products }}
  ON search_category IN ('', category_name) AND lower(product_name) LIKE '%' || lower(search_text) || '%' ESCAPE '\'
