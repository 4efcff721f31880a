FROM fact_signal f
WHERE NOT EXISTS (
    FROM fact_signal e
    WHERE e.fact_id < f.fact_id AND e.datetime_begin = f.datetime_begin
      AND e.value_type = f.value_type AND e.dim_power_price_area_sk = f.dim_power_price_area_sk
      AND e.dim_strategy_sk = f.dim_strategy_sk
)
