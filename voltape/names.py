"""Column names shared by most tables."""

AREA = "power_price_area"
GRID = "power_grid"
PERIOD = "datetime_begin"
EXECUTED = "trade_exec_time"
RECEIVED = "received_at"
VALUE = "fact_value"
INSERTED = "row_insert_datetime"
UPDATED = "row_update_datetime"

# A delivery is keyed by area and start time. It can span several contracts.
DELIVERY = [AREA, PERIOD]
# Trade ids don't follow execution order; they only break ties between equal timestamps.
EXECUTION_ORDER = [EXECUTED, "trade_id"]
