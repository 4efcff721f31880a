"""Schema definitions for the input tables. Timestamps are UTC instants."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DECIMAL = DecimalType(38, 10)
DOUBLE = DoubleType()
FLOAT = FloatType()
TEXT = StringType()
TIME = TimestampType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def types_of(schema: StructType) -> dict[str, DataType]:
    """Return a mapping of column names to data types."""
    return {field.name: field.dataType for field in schema}


_REVISION_COLUMNS = dict(
    revision_id=BIGINT, datetime_begin=TIME, fact_value=DOUBLE, row_insert_datetime=TIME
)
_LOAD_SERIES_COLUMNS = dict(power_grid=TEXT, data_provider=TEXT, value_type=TEXT)
AUDIT_COLUMNS = dict(row_insert_datetime=TIME, row_update_datetime=TIME)

SCHEMAS = {
    "trades": schema_of(
        trade_id=BIGINT,
        contract_id=BIGINT,
        trade_exec_time=TIME,
        px=BIGINT,
        qty=BIGINT,
        received_at=TIME,
    ),
    "contract_info": schema_of(
        contract_id=BIGINT,
        power_price_area=TEXT,
        prod=TEXT,
        dlvrystart=TIME,
        dlvryend=TIME,
        remark=TEXT,
    ),
    "day_ahead": schema_of(
        **_REVISION_COLUMNS,
        power_price_area=TEXT,
        auction=TEXT,
        granularity=TEXT,
        trading_venue=TEXT,
        value_unit=TEXT,
        value_type=TEXT,
        data_provider=TEXT,
        own_trade=BOOLEAN,
        block_id=BIGINT,
    ),
    "load_forecast": schema_of(
        **_REVISION_COLUMNS, datetime_forecast=TIME, **_LOAD_SERIES_COLUMNS
    ),
    "load_actual": schema_of(**_REVISION_COLUMNS, **_LOAD_SERIES_COLUMNS),
    "flow_batches": schema_of(
        batch_id=BIGINT,
        datetime_begin=TIME,
        dim_power_price_area_sk_from=TEXT,
        dim_power_price_area_sk_to=TEXT,
        dim_power_grid_sk=TEXT,
        dim_data_provider_sk=TEXT,
        fact_value=DOUBLE,
    ),
    "fact_power_flow": schema_of(
        fact_id=BIGINT,
        datetime_begin=TIME,
        dim_power_price_area_sk_from=BIGINT,
        dim_power_price_area_sk_to=BIGINT,
        dim_power_grid_sk=BIGINT,
        dim_data_provider_sk=BIGINT,
        fact_value=FLOAT,
        **AUDIT_COLUMNS,
    ),
    "fact_signal": schema_of(
        fact_id=BIGINT,
        datetime_begin=TIME,
        value_type=TEXT,
        fact_value=DECIMAL,
        dim_data_provider_sk=BIGINT,
        dim_power_price_area_sk=BIGINT,
        dim_granularity_sk=BIGINT,
        dim_strategy_sk=BIGINT,
        dim_product_type_sk=BIGINT,
        dim_signal_type_sk=BIGINT,
        dim_direction_sk=BIGINT,
        **AUDIT_COLUMNS,
    ),
    "tape_lines": schema_of(line_id=BIGINT, file_name=TEXT, line_text=TEXT),
    "dim_power_price_area": schema_of(
        dim_power_price_area_sk=BIGINT,
        power_price_area=TEXT,
        eic_code=TEXT,
        power_grid=TEXT,
    ),
    "dim_power_grid": schema_of(
        dim_power_grid_sk=BIGINT, power_grid=TEXT, eic_code=TEXT
    ),
    "dim_labels": schema_of(label_sk=BIGINT, dim_name=TEXT, label=TEXT),
}
