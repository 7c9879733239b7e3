SELECT * EXCLUDE (exact_total) FROM {{ valued_lines }}
