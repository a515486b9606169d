"""Spark SQL definitions of the models, needed because the catalog stores views as SQL text.

`{sales}` and `{customers}` are placeholders for the raw tables. Tests check that each view returns
the same rows and types as its DataFrame implementation.
"""

from tillhouse.functions.dates import TRAILING_DAYS
from tillhouse.models.marts import TOP_ROWS

MART_VIEW = "mart_top_clientes"

_AMOUNT_SQL = "coalesce(cantidad * precio_unitario, 0)"
_TOTAL_SQL = f"CAST(sum({_AMOUNT_SQL}) AS DECIMAL(38, 2))"
_TITLE_CASE_NAME_SQL = """array_join(transform(
    split(trim(coalesce(nombre, '')), ' '),
    word -> upper(substring(word, 1, 1)) || lower(substring(word, 2))), ' ')"""
_MONTHLY_TOTALS_SQL = f"""
    SELECT cliente_id, trunc(date(fecha_venta), 'month') AS mes,
           {_TOTAL_SQL} AS total_ingresos, count(*) AS cantidad_ventas
    FROM {{sales}}
    GROUP BY cliente_id, mes"""

VIEWS = {
    "stg_ventas": f"""
        SELECT id AS venta_id, cliente_id, date(fecha_venta) AS fecha,
               lower(trim(producto)) AS producto, nullif(cantidad, 0) AS cantidad, precio_unitario,
               coalesce(try_cast({_AMOUNT_SQL} AS DECIMAL(14, 2)),
                        raise_error({_AMOUNT_SQL} || ' does not fit decimal(14,2)')) AS monto
        FROM {{sales}}""",
    "stg_clientes": f"""
        SELECT id, {_TITLE_CASE_NAME_SQL} AS nombre, date(fechaalta) AS fecha_alta,
               lower(trim(canalorigen)) AS canal
        FROM {{customers}}""",
    "int_ingresos_mensuales_v1": f"SELECT cliente_id, mes, total_ingresos FROM ({_MONTHLY_TOTALS_SQL})",
    "int_ingresos_mensuales_v2": f"""
        SELECT cliente_id, mes, total_ingresos, cantidad_ventas,
               CAST((total_ingresos * 1000 DIV cantidad_ventas) * 0.001 AS DECIMAL(14, 2))
                   AS ticket_promedio,
               sum(total_ingresos) OVER (PARTITION BY cliente_id ORDER BY mes) AS acumulado_cliente
        FROM ({_MONTHLY_TOTALS_SQL})""",
    MART_VIEW: f"""
        WITH totals AS (
            SELECT cliente_id, {_TOTAL_SQL} AS total
            FROM {{sales}}
            WHERE fecha_venta >= (
                SELECT CAST(date(max(fecha_venta)) - {TRAILING_DAYS} AS TIMESTAMP_NTZ)
                FROM {{sales}})
            GROUP BY cliente_id
        ), best AS (
            SELECT cliente_id, nombre, total
            FROM totals JOIN {{customers}} ON id = cliente_id
            ORDER BY total DESC, cliente_id
            LIMIT {TOP_ROWS}
        )
        SELECT cliente_id, {_TITLE_CASE_NAME_SQL} AS nombre, total AS total_ult_90_dias,
               bigint(dense_rank() OVER (ORDER BY total DESC)) AS ranking_top
        FROM best
        ORDER BY ranking_top, cliente_id""",
}
