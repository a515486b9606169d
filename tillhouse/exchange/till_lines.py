"""Parsing and column-level validation for till text exports.

Each line holds the six raw sales columns, delimited by ';' with no quoting or trimming. Empty
fields are parsed as null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    get,
    inline,
    length,
    lit,
    nullif,
    size,
    split,
    struct,
    when,
)

from tillhouse.tables import BIGINT, INT, PRICE, RAW_SALES, LOCAL_TIMESTAMP, TEXT, Field

SEPARATOR = ";"

# Accepted format for each type. Timestamps are yyyy-MM-dd HH:mm:ss, or yyyyMMdd for midnight.
TYPE_PATTERNS = {
    BIGINT: r"[0-9]{1,18}",
    INT: r"-?[0-9]{1,9}",
    PRICE: r"-?[0-9]{1,10}(\.[0-9]{1,2})?",
    LOCAL_TIMESTAMP: r"(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}|[0-9]{8})",
}


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse `linea` into typed sales columns and add a rejection `reason`, null for valid lines."""
    reason = when(~col("six_fields"), "wrong_field_count")
    for field in RAW_SALES.fields:
        reason = reason.when(_is_violation(field), f"invalid_{field.name}")
    return _split_fields(lines_df).select(
        *lines_df.columns, *RAW_SALES.columns, reason.alias("reason")
    )


def parse_sales_permissive(lines_df: DataFrame) -> DataFrame:
    """Parse each six-field `linea`, nulling malformed values and ignoring text length limits."""
    text_columns = {
        f.name: nullif(_raw_field(f), lit(""))
        for f in RAW_SALES.fields
        if f.type == TEXT
    }
    return (
        _split_fields(lines_df)
        .where("six_fields")
        .withColumns(text_columns)
        .select("linea", *RAW_SALES.columns)
    )


def count_column_violations(lines_df: DataFrame) -> DataFrame:
    """Count checked lines, skipped lines, empty values and violations per `archivo` and column."""
    has_six_fields = col("six_fields")
    column_metrics = [
        struct(
            lit(field.name).alias("column_name"),
            count_if(has_six_fields).alias("checked"),
            count_if(~has_six_fields).alias("skipped"),
            count_if(has_six_fields & (_raw_field(field) == "")).alias("empty_values"),
            count_if(has_six_fields & _is_violation(field)).alias("violations"),
        )
        for field in RAW_SALES.fields
    ]
    file_metrics_df = (
        _split_fields(lines_df)
        .groupBy("archivo")
        .agg(array(*column_metrics).alias("columns"))
    )
    return file_metrics_df.select("archivo", inline("columns"))


def _split_fields(lines_df: DataFrame) -> DataFrame:
    has_six_fields = size("fields").eqNullSafe(len(RAW_SALES.fields))
    return lines_df.withColumn("fields", split("linea", SEPARATOR)).withColumns(
        {
            "six_fields": has_six_fields,
            **{field.name: _parse_field(field) for field in RAW_SALES.fields},
        }
    )


def _raw_field(field: Field) -> Column:
    return get("fields", RAW_SALES.fields.index(field))


def _parse_field(field: Field) -> Column:
    """Return the field's typed value, or null if it is empty or malformed."""
    raw_value = _raw_field(field)
    if field.type == TEXT:
        return when(length(raw_value).between(1, field.max_length), raw_value)
    is_well_formed = raw_value.rlike(rf"\A(?:{TYPE_PATTERNS[field.type]})\z")
    if field.type == LOCAL_TIMESTAMP:
        iso_date = concat_ws(
            "-", raw_value.substr(1, 4), raw_value.substr(5, 2), raw_value.substr(7, 2)
        )
        raw_value = when(length(raw_value) == 8, iso_date).otherwise(raw_value)
    return when(is_well_formed, raw_value.try_cast(field.type))


def _is_violation(field: Field) -> Column:
    is_null = col(field.name).isNull()
    return is_null if field.required else is_null & (_raw_field(field) != "")
