"""Helpers for passing columns with arbitrary names and types through an operator."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, to_json
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType


def named(name: str) -> Column:
    """Reference a column by exact name, quoted so Spark does not parse dots as struct access."""
    return col(f"`{name.replace('`', '``')}`")


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to a lower-case temporary column name until no DataFrame uses it."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def comparable_columns(df: DataFrame) -> list[Column]:
    """Return all columns in hashable, sortable form, serialising maps and variants to JSON."""
    return [
        (
            named(field.name)
            if _is_comparable(field.dataType)
            else to_json(named(field.name))
        )
        for field in df.schema
    ]


def _is_comparable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_comparable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_comparable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))
