SELECT * EXCLUDE (px, qty), px / 100 AS price, qty / 1000 AS qt FROM trades
