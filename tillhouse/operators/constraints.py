"""Table constraints expressed as predicates that are true for violating rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, length, lit
from pyspark.sql.types import StructType

from tillhouse.tables import Field, TableSpec


def is_missing(field: Field) -> Column:
    """Check whether a required value is null."""
    return col(field.name).isNull() if field.required else lit(False)


def is_out_of_range(field: Field) -> Column:
    """Check whether a non-null value fails to cast to the declared type."""
    value = col(field.name)
    return value.isNotNull() & value.try_cast(field.type).isNull()


def is_too_long(field: Field) -> Column:
    """Check whether a string exceeds the declared maximum length, in code points."""
    return length(field.name) > field.max_length if field.max_length else lit(False)


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row, ignoring keys that contain a null."""
    counts = (
        df.dropna(subset=list(key_columns))
        .groupBy(*key_columns)
        .agg(count("*").alias("_rows"))
    )
    return counts.where(col("_rows") > 1).select(*key_columns)


def length_rules(table: TableSpec) -> dict[str, Column]:
    """Return the table's string length rules, keyed by rule name."""
    return {f"{f.name} too long": is_too_long(f) for f in table.fields if f.max_length}


def enforced_rules(table: TableSpec, source_schema: StructType) -> dict[str, Column]:
    """Return the rules enforced on write that `source_schema` rows could violate, keyed by name."""
    rules = length_rules(table) if table.enforce_lengths else {}
    for field in table.fields:
        if field.required:
            rules[f"null {field.name}"] = is_missing(field)
        if source_schema[field.name].dataType != field.type:
            rules[f"{field.name} out of range"] = is_out_of_range(field)
    return rules


def cast_to_schema(table: TableSpec, source_schema: StructType) -> list[Column]:
    """Cast the table's columns to their declared types, yielding null where `is_out_of_range`."""
    return [
        (
            col(field.name)
            if source_schema[field.name].dataType == field.type
            else col(field.name).try_cast(field.type).alias(field.name)
        )
        for field in table.fields
    ]
