SELECT * EXCLUDE (px, qty, received_at), px / 100 AS price, qty / 1000 AS qt FROM ${tape_rows}
