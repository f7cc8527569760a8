"""Validate the run table's constraints, which Parquet does not enforce."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType

from runledger.functions.text import concat_matching_names
from runledger.operators.mapping import RUN_FIELDS, Field, FieldMapping


def stored_value(field: Field) -> Column:
    """Cast a mapped field to its stored type, rounding half away from zero. NaN and overflow become null."""
    return F.col(field.column).try_cast(field.stored_type).alias(field.column)


def overflows(field: Field, source_type: DataType) -> Column:
    """Return whether a mapped field's value cannot be represented in its stored type."""
    value = F.col(field.column)
    if source_type == field.stored_type:
        return F.lit(False)
    cast_failed = stored_value(field).isNull()
    if isinstance(source_type, DoubleType) and isinstance(
        field.stored_type, DecimalType
    ):
        # The cast is slow, so only attempt it for values near the limit.
        near_limit = (
            F.abs(value)
            >= 10.0 ** (field.stored_type.precision - field.stored_type.scale) / 2
        )
        return near_limit & ~F.isnan(value) & cast_failed
    return value.isNotNull() & cast_failed


def with_violations(
    df: DataFrame, mapping: FieldMapping = RUN_FIELDS, unfit: Column | None = None
) -> DataFrame:
    """Add ``violations``: the names of columns that violate a constraint, or an empty string for a valid row.

    Values are left unchanged so that rejected rows can be quarantined as received. ``unfit`` is a struct
    that flags additional columns as invalid.
    """
    violation_conditions = {}
    for field in mapping.fields:
        value = F.col(field.column)
        condition = overflows(field, df.schema[field.column].dataType)
        if field.required:
            condition |= value.isNull()
        if field.max_length is not None:
            condition |= F.length(value) > field.max_length
        if unfit is not None:
            condition |= unfit[field.column]
        violation_conditions[field.column] = condition
    return df.withColumn("violations", concat_matching_names(violation_conditions))


def is_accepted() -> Column:
    """Return whether a validated row has no constraint violations."""
    return F.col("violations") == ""


def cast_to_stored_types(
    df: DataFrame, mapping: FieldMapping = RUN_FIELDS
) -> DataFrame:
    """Cast every mapped field to its stored type."""
    return df.withColumns(
        {field.column: stored_value(field) for field in mapping.fields}
    )
