WITH centred AS (
    SELECT *, median(px::DOUBLE) OVER contract AS centre, count(*) OVER contract AS n_trades
    FROM ${usable_trades}
    WINDOW contract AS (PARTITION BY contract_id)
), scaled AS (
    SELECT *, median(abs(px - centre)) OVER (PARTITION BY contract_id) AS spread FROM centred
)
SELECT trade_id, contract_id, px / 100 AS price, centre / 100 AS median_price, spread / 100 AS mad,
       (px - centre) / 100 AS deviation
FROM scaled
WHERE n_trades >= 10 AND abs(px - centre) > 10 * spread AND abs(px - centre) > 5000
