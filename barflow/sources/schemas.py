"""Declared schemas of the input tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


_KEY_TYPES = {"symbol": StringType(), "ts": TimestampNTZType()}
_VALUE_TYPES = {
    "open": DoubleType(),
    "high": DoubleType(),
    "low": DoubleType(),
    "close": DoubleType(),
    "volume": LongType(),
    "dividends": DoubleType(),
    "stock_splits": DoubleType(),
}

BAR_KEY = tuple(_KEY_TYPES)
BAR_VALUES = tuple(_VALUE_TYPES)
BAR_COLUMNS = BAR_KEY + BAR_VALUES
BAR_DDL = ", ".join(
    f"{name} {dtype.simpleString()}"
    for name, dtype in (_KEY_TYPES | _VALUE_TYPES).items()
)

TABLE_SCHEMAS = {
    "price_bars": _build_schema(**_KEY_TYPES, **_VALUE_TYPES),
    "bar_updates": _build_schema(
        update_id=LongType(),
        **_KEY_TYPES,
        **_VALUE_TYPES,
        fetched_at=TimestampNTZType(),
    ),
    "history_files": _build_schema(
        file_id=LongType(),
        symbol=StringType(),
        fetched_at=TimestampNTZType(),
        content=StringType(),
    ),
    "run_requests": _build_schema(
        request_id=LongType(),
        ticker=StringType(),
        period=StringType(),
        test_size=DoubleType(),
    ),
    "forecasts": _build_schema(
        model_name=StringType(), **_KEY_TYPES, p_up=DoubleType()
    ),
}


def check_schema(schema: StructType, table: str) -> None:
    """Validate `schema` against the declared schema of `table`; extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in schema}
    errors = []
    for field in TABLE_SCHEMAS[table]:
        expected = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} ({expected}) is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            errors.append(f"column {field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
