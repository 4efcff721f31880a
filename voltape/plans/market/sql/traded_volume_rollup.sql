SELECT (3 - bit_count(grouping(power_price_area, prod, delivery_date)))::INT AS detail,
       power_price_area, prod, delivery_date, count(*) AS n_trades,
       count(DISTINCT contract_id) AS n_contracts, sum(energy) AS energy_mwh,
       sum(energy * price) AS turnover, turnover / energy_mwh AS mean_price
FROM (
    SELECT t.*, timezone('UTC', datetime_begin)::DATE AS delivery_date,
           qt * (epoch_us(dlvryend) - epoch_us(dlvrystart)) / 36e8 AS energy
    FROM ${validated_trades} t JOIN contract_info USING (contract_id)
    WHERE dlvryend > dlvrystart
)
GROUP BY ROLLUP (power_price_area, prod, delivery_date)
HAVING count(*) > 0
