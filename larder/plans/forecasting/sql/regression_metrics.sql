WITH examples AS {{ split_training_rows }},
errors AS (
    SELECT total_sales::DOUBLE AS actual,
           actual - coalesce(
               (SELECT avg(total_sales) FROM examples WHERE is_training AND product_id = held_out.product_id),
               (SELECT avg(total_sales) FROM examples WHERE is_training)
           ) AS miss
    FROM examples AS held_out
    WHERE NOT is_training
)
SELECT count(*) AS row_count,
       sqrt(avg(miss * miss)) AS rmse,
       avg(abs(miss)) AS mae,
       1 - sum(miss * miss) / nullif(count(*) * var_pop(actual), 0) AS r2
FROM errors
