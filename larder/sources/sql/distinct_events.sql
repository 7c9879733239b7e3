SELECT * FROM app_events QUALIFY row_number() OVER (PARTITION BY seq) = 1
