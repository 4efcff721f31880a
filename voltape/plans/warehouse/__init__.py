"""Jobs that load, exchange and maintain the tables of the star schema."""
