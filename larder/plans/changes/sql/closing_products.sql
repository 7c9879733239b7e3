SELECT edited.* EXCLUDE (applied_seq) REPLACE (closing_stock AS units_in_stock)
FROM {{ update_products }} AS edited
JOIN {{ inventory_replay }} USING (product_id)
UNION ALL
SELECT * EXCLUDE (seq, outcome) FROM {{ insert_products }} WHERE outcome = 'inserted'
