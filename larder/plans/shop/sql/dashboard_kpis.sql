SELECT (SELECT count(*) FROM {{ storefront_products }}) AS product_count,
       (SELECT count(*) FROM {{ current_order_headers }}) AS order_count,
       (SELECT count(*) FROM {{ reorder_alerts }}) AS alert_count
