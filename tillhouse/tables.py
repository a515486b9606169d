"""Schemas, keys and partitioning for every table that the jobs read or write."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

INT = IntegerType()
BIGINT = LongType()
TEXT = StringType()
DATE = DateType()
LOCAL_TIMESTAMP = TimestampNTZType()
UTC_TIMESTAMP = TimestampType()

PRICE = DecimalType(12, 2)
SALE_AMOUNT = DecimalType(14, 2)
DAY_TOTAL = DecimalType(18, 2)
TOTAL = DecimalType(38, 2)

# Metadata columns for merge-on-read tables, which store new row versions alongside older ones.
REVISION, DELETED = "revision", "deleted"


@dataclass(frozen=True)
class Field:
    """A column definition. Every write enforces `required` and the type's range."""

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition: its schema, its key and the date column used for loading.

    If `partitioned` is set, that date is the partition column. A `small` table's size is independent
    of sales volume. With `enforce_lengths`, a write fails if a string exceeds its `max_length`.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    date_column: str | None = None
    partitioned: bool = False
    small: bool = False
    enforce_lengths: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_columns(self) -> list[str]:
        return [name for name in self.columns if name not in self.key]

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def schema(self) -> StructType:
        """The Spark schema. All fields are nullable, as NOT NULL isn't enforced on Parquet data."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def named(self, name: str) -> TableSpec:
        """Return a copy of this spec with a different table name."""
        return replace(self, name=name)


_ID = Field("id", BIGINT, required=True)
_NULLABLE_ID = Field("id", BIGINT)
_MESSAGE_ID = Field("envio_id", BIGINT, required=True)
_RECEIVED_AT = Field("recibido_en", LOCAL_TIMESTAMP, required=True)
_REASON = Field("reason", TEXT, required=True)
_FILE = Field("archivo", TEXT, required=True)
_DAY = Field("fecha", DATE, required=True)
_SALE_COUNT = Field("cantidad_ventas", BIGINT, required=True)

_CUSTOMER_FIELDS = (
    Field("nombre", TEXT, max_length=100),
    Field("fechaalta", LOCAL_TIMESTAMP),
    Field("canalorigen", TEXT, max_length=50),
)
_SALE_FIELDS = (
    Field("cliente_id", BIGINT),
    Field("fecha_venta", LOCAL_TIMESTAMP),
    Field("producto", TEXT, max_length=100),
    Field("cantidad", INT),
    Field("precio_unitario", PRICE),
)
_SALE_ROW_FIELDS = (
    _ID,
    Field("cliente_id", BIGINT, required=True),
    Field("producto_id", BIGINT, required=True),
    _DAY,
    Field("monto", PRICE, required=True),
)
_NULLABLE_SALE_ROW_FIELDS = tuple(
    replace(field, required=False) for field in _SALE_ROW_FIELDS
)
_CUSTOMER_MONTH_FIELDS = (
    Field("cliente_id", BIGINT),
    Field("mes", DATE),
    Field("total_ingresos", TOTAL, required=True),
    _SALE_COUNT,
    Field("ticket_promedio", SALE_AMOUNT),
)
_REVISION_FIELDS = (
    Field(REVISION, INT, required=True),
    Field(DELETED, BooleanType(), required=True),
)

# Raw tables and their input feeds.
RAW_CUSTOMERS = TableSpec("raw_clientes", (_ID, *_CUSTOMER_FIELDS), key=("id",))
RAW_SALES = TableSpec(
    "raw_ventas",
    (_ID, *_SALE_FIELDS),
    key=("id",),
    date_column="fecha_venta",
    partitioned=True,
)
INCOMING_CUSTOMERS = TableSpec(
    "lote_clientes", (_MESSAGE_ID, _NULLABLE_ID, *_CUSTOMER_FIELDS)
)
INCOMING_SALES = TableSpec("lote_ventas", (_MESSAGE_ID, _NULLABLE_ID, *_SALE_FIELDS))
NEW_SALES = TableSpec(
    "ventas_nuevas", (_RECEIVED_AT, *_SALE_FIELDS), date_column="fecha_venta"
)
SALE_LINES = TableSpec("ventas_texto", (_FILE, Field("linea", TEXT)))

# Source, target and feed for the row-level loads.
SOURCE_ROWS = TableSpec(
    "ventas_crudas",
    _SALE_ROW_FIELDS,
    key=("id",),
    date_column="fecha",
    partitioned=True,
)
LOADED_ROWS = SOURCE_ROWS.named("ventas_limpias")
ROW_FEED = TableSpec(
    "ventas_envios",
    (_MESSAGE_ID, _RECEIVED_AT, *_NULLABLE_SALE_ROW_FIELDS),
    date_column="fecha",
)

# Incrementally maintained aggregates.
DAILY_TOTALS = TableSpec(
    "totales_diarios",
    (
        _DAY,
        Field("total_monto", DAY_TOTAL, required=True),
        _SALE_COUNT,
        Field("last_loaded_at", UTC_TIMESTAMP, required=True),
    ),
    key=("fecha",),
    date_column="fecha",
    small=True,
)
DAILY_BUYERS = TableSpec(
    "compradores_diarios",
    (_DAY, _SALE_COUNT, Field("buyers_sketch", BinaryType(), required=True)),
    key=("fecha",),
    date_column="fecha",
    small=True,
)
MONTHLY_SALES = TableSpec(
    "ventas_mensuales",
    (*_CUSTOMER_MONTH_FIELDS, *_REVISION_FIELDS),
    key=("cliente_id", "mes"),
    date_column="mes",
    partitioned=True,
)
MONTHLY_METRICS = replace(
    MONTHLY_SALES,
    name="metricas_mensuales",
    fields=(
        *_CUSTOMER_MONTH_FIELDS,
        Field("acumulado_cliente", TOTAL, required=True),
        *_REVISION_FIELDS,
    ),
)
WINDOW_SALES = TableSpec(
    "ventas_en_ventana",
    (Field("cliente_id", BIGINT), _DAY, Field("monto", TOTAL, required=True)),
    date_column="fecha",
    partitioned=True,
)
WINDOW_TOTALS = TableSpec(
    "totales_en_ventana",
    (
        Field("cliente_id", BIGINT),
        Field("monto", TOTAL, required=True),
        Field("summands", BIGINT, required=True),
        *_REVISION_FIELDS,
    ),
    key=("cliente_id",),
)
TOP_CUSTOMERS = TableSpec(
    "top_clientes",
    (
        Field("cliente_id", BIGINT, required=True),
        Field("nombre", TEXT, required=True),
        Field("total_ult_90_dias", TOTAL, required=True),
        Field("ranking_top", BIGINT, required=True),
    ),
    key=("cliente_id",),
    small=True,
)
STAGED_SALES = TableSpec(
    "ventas_validadas",
    (
        _RECEIVED_AT,
        Field("cliente_id", BIGINT, required=True),
        _DAY,
        Field("producto", TEXT),
        Field("cantidad", INT),
        Field("precio_unitario", PRICE),
        Field("monto", TOTAL, required=True),
    ),
    date_column="recibido_en",
    partitioned=True,
)

# ETL control and state tables.
CONTROL = TableSpec(
    "etl_control",
    (
        Field("proceso", TEXT, required=True, max_length=128),
        Field("last_loaded_date", DATE),
        Field("updated_at", UTC_TIMESTAMP, required=True),
    ),
    key=("proceso",),
    small=True,
)
RUN_LOG = TableSpec(
    "etl_ejecuciones",
    (
        Field("proceso", TEXT, required=True),
        Field("rule", TEXT, required=True),
        Field("started_at", UTC_TIMESTAMP, required=True),
        Field("seconds", DoubleType(), required=True),
        Field("watermark", DATE),
        Field("rows_read", BIGINT, required=True),
        Field("rows_written", BIGINT, required=True),
    ),
    small=True,
)
HOURLY_MESSAGE_COUNTS = TableSpec(
    "envios_por_hora",
    (
        Field("hora", LOCAL_TIMESTAMP, required=True),
        Field("block", BIGINT, required=True),
        Field("messages", BIGINT, required=True),
        Field("incomplete", BIGINT, required=True),
        Field("late", BIGINT, required=True),
    ),
    date_column="hora",
    partitioned=True,
)
APPLIED_MESSAGES = replace(
    LOADED_ROWS, name="envios_aplicados", fields=(_ID, _DAY, _RECEIVED_AT, _MESSAGE_ID)
)
SEEN_MESSAGES = TableSpec(
    "envios_vistos",
    (_MESSAGE_ID, _RECEIVED_AT),
    date_column="recibido_en",
    partitioned=True,
)

# Quarantine tables: rejected rows retained for manual review.
UNDATED_SALES = TableSpec("ventas_sin_fecha", (_NULLABLE_ID, *_SALE_FIELDS))
CUSTOMERS_WITHOUT_ID = replace(
    INCOMING_CUSTOMERS, name="clientes_sin_id", key=("envio_id",)
)
SALES_WITHOUT_ID = replace(INCOMING_SALES, name="ventas_sin_id", key=("envio_id",))
FUTURE_DATED_ROWS = replace(SOURCE_ROWS, name="ventas_futuras", partitioned=False)
REJECTED_MESSAGES = TableSpec(
    "envios_rechazados",
    (*ROW_FEED.fields, _REASON, Field("copies", BIGINT, required=True)),
)
REJECTED_SALES = TableSpec(
    "ventas_rechazadas", (*NEW_SALES.fields, Field("outcome", TEXT, required=True))
)
REJECTED_LINES = TableSpec("lineas_rechazadas", (*SALE_LINES.fields, _REASON))
OVERLONG_CUSTOMERS = TableSpec(
    "clientes_demasiado_largos", (*RAW_CUSTOMERS.fields, _REASON)
)
OVERLONG_SALES = TableSpec("ventas_demasiado_largas", (*RAW_SALES.fields, _REASON))

# Registry of all warehouse tables, keyed by name.
STORED_TABLES = {
    table.name: table
    for table in (
        RAW_CUSTOMERS,
        RAW_SALES,
        SOURCE_ROWS,
        LOADED_ROWS,
        DAILY_TOTALS,
        DAILY_BUYERS,
        MONTHLY_SALES,
        MONTHLY_METRICS,
        WINDOW_SALES,
        WINDOW_TOTALS,
        TOP_CUSTOMERS,
        STAGED_SALES,
        CONTROL,
        RUN_LOG,
        HOURLY_MESSAGE_COUNTS,
        APPLIED_MESSAGES,
        SEEN_MESSAGES,
        UNDATED_SALES,
        CUSTOMERS_WITHOUT_ID,
        SALES_WITHOUT_ID,
        FUTURE_DATED_ROWS,
        REJECTED_MESSAGES,
        REJECTED_SALES,
        REJECTED_LINES,
        OVERLONG_CUSTOMERS,
        OVERLONG_SALES,
    )
}
