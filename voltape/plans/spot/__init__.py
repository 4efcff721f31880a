"""Day-ahead auction results and the spot prices derived from them."""
