"""Revenue by customer, channel and cohort.

Sales are always aggregated by customer and period before any join or window function, so a window
partition has at most one row per calendar day, regardless of the customer's sales volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    grouping,
    inline,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
)

from tillhouse.functions.dates import TRAILING_DAYS, month_of, months_apart
from tillhouse.functions.money import average_sale, money_sum
from tillhouse.functions.text import clean_label, has_text
from tillhouse.models.daily import daily_totals
from tillhouse.models.monthly import monthly_revenue, monthly_totals
from tillhouse.models.staging import cleaned_sales, staged_customers
from tillhouse.operators.ordered import (
    OrderedRows,
    overall_sum,
    global_row_number,
    running_sum,
)


def trailing_revenue(raw_sales: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Compute trailing-window revenue and sale counts per customer and purchase date."""
    customer_window = Window.partitionBy("cliente_id").orderBy("day_no")

    def trailing_sum(column: str) -> Column:
        # Subtract two cumulative sums: a sliding frame would be re-aggregated for every row.
        cumulative = F.sum(column).over(customer_window)
        before_window = F.sum(column).over(
            customer_window.rangeBetween(Window.unboundedPreceding, -days - 1)
        )
        return cumulative - coalesce(before_window, lit(0))

    daily_sales = daily_totals(_attributed_sales(raw_sales), "cliente_id")
    return daily_sales.withColumn("day_no", unix_date("fecha")).select(
        "cliente_id",
        "fecha",
        "total_monto",
        trailing_sum("total_monto").alias("total_ult_90_dias"),
        trailing_sum("cantidad_ventas").alias("ventas_ult_90_dias"),
        (col("day_no") - lag("day_no").over(customer_window)).alias(
            "days_since_previous"
        ),
    )


def revenue_shares(raw_sales: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Rank known customers by descending revenue, with cumulative revenue and share of total."""
    totals = (
        cleaned_sales(raw_sales)
        .groupBy("cliente_id")
        .agg(money_sum("monto").alias("total_ingresos"))
        .join(_prepare_customers(raw_customers), "cliente_id", "left_semi")
    )
    ranked = OrderedRows.of(
        totals, [desc("total_ingresos"), "cliente_id"]
    ).with_columns(
        place=global_row_number(),
        running_ingresos=running_sum("total_ingresos"),
        overall=overall_sum("total_ingresos"),
    )
    share = try_divide(
        col("running_ingresos").cast("double"), col("overall").cast("double")
    )
    return ranked.rows.withColumn("running_share", share).drop("overall")


def monthly_movements(raw_sales: DataFrame) -> DataFrame:
    """Aggregate monthly customers and revenue as 'new', 'retained', 'returned' or 'lapsed'."""
    customer_window = Window.partitionBy("cliente_id").orderBy("mes")
    last_active = lag("mes").over(customer_window)
    next_month = add_months("mes", 1)
    is_retained = last_active == add_months("mes", -1)
    movement = (
        when(last_active.isNull(), "new")
        .when(is_retained, "retained")
        .otherwise("returned")
    )
    active_months = monthly_revenue(cleaned_sales(_attributed_sales(raw_sales))).select(
        "mes",
        movement.alias("movement"),
        "total_ingresos",
        when(is_retained, lag("total_ingresos").over(customer_window)).alias(
            "previous_ingresos"
        ),
        lead("mes").over(customer_window).eqNullSafe(next_month).alias("stays"),
    )
    active_row = struct("mes", "movement", "total_ingresos", "previous_ingresos")
    lapsed_row = struct(
        next_month.alias("mes"),
        lit("lapsed").alias("movement"),
        lit(None).alias("total_ingresos"),
        col("total_ingresos").alias("previous_ingresos"),
    )
    movement_rows = when(col("stays"), array(active_row)).otherwise(
        array(active_row, lapsed_row)
    )
    summary = (
        active_months.select(inline(movement_rows))
        .groupBy("mes", "movement")
        .agg(
            count("*").alias("customers"),
            money_sum("total_ingresos").alias("total_ingresos"),
            money_sum("previous_ingresos").alias("previous_ingresos"),
        )
    )
    # Drop the last month: it falls after the end of the data, so every customer appears to lapse.
    is_observed = col("mes") < F.max("mes").over(Window.partitionBy())
    return (
        summary.withColumn("observed", is_observed).where("observed").drop("observed")
    )


def cohort_revenue(raw_sales: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Aggregate buyers and revenue by monthly sign-up cohort and months since sign-up."""
    customer_cohorts = _prepare_customers(
        raw_customers.dropna(subset="fechaalta")
    ).select("cliente_id", month_of("fecha_alta").alias("cohort"))
    cohort_sizes = customer_cohorts.groupBy("cohort").agg(
        count("*").alias("cohort_size")
    )
    cohort_metrics = (
        monthly_revenue(cleaned_sales(_attributed_sales(raw_sales)))
        .join(customer_cohorts, "cliente_id")
        .groupBy("cohort", months_apart("mes", "cohort").alias("month_offset"))
        .agg(
            count("*").alias("buyers"),
            money_sum("total_ingresos").alias("total_ingresos"),
        )
    )
    running_revenue = F.sum("total_ingresos").over(
        Window.partitionBy("cohort").orderBy("month_offset")
    )
    return cohort_metrics.join(cohort_sizes, "cohort").select(
        "cohort",
        "month_offset",
        "cohort_size",
        "buyers",
        "total_ingresos",
        running_revenue.alias("running_ingresos"),
    )


def channel_totals(raw_sales: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Aggregate revenue, sales and exact buyer counts by sign-up channel and month, with subtotals.

    Each customer has one channel and one first month, so counting by those makes distinct buyers
    additive. The cube can then run on channel-month aggregates instead of four copies of the sales.
    """
    customer_months = monthly_totals(cleaned_sales(raw_sales)).withColumn(
        "month_no", row_number().over(Window.partitionBy("cliente_id").orderBy("mes"))
    )
    channel_months = (
        customer_months.join(_prepare_customers(raw_customers), "cliente_id", "left")
        .groupBy("canal", "mes")
        .agg(
            F.sum("total_ingresos").alias("revenue"),
            F.sum("cantidad_ventas").alias("sales"),
            count("cliente_id").alias("active"),
            count(when(col("month_no") == 1, col("cliente_id"))).alias("first_seen"),
        )
    )
    by_channel = grouping("canal") == 0
    by_month = grouping("mes") == 0
    level = when(by_channel & by_month, "canal_mes").when(by_channel, "canal")
    totals = channel_months.cube("canal", "mes").agg(
        level.when(by_month, "mes").otherwise("total").alias("level"),
        money_sum("revenue").alias("total_ingresos"),
        F.sum("sales").alias("cantidad_ventas"),
        average_sale(F.sum("revenue"), F.sum("sales")).alias("ticket_promedio"),
        when(by_month, F.sum("active")).otherwise(F.sum("first_seen")).alias("buyers"),
    )
    return totals.select("level", *totals.drop("level").columns)


def product_lists(raw_sales: DataFrame, separator: str = " | ") -> DataFrame:
    """Concatenate each customer's distinct products in order of first purchase.

    Repeat purchases are deduplicated first, so list size is bounded by the product catalogue. Rows
    are repartitioned by customer before collecting, because flat rows shuffle faster than arrays.
    """
    first_purchases = (
        _attributed_sales(raw_sales)
        .where(has_text("producto"))
        .groupBy("cliente_id", clean_label("producto").alias("producto"))
        .agg(F.min("fecha_venta").alias("first_bought"))
    )
    sorted_products = sort_array(collect_list(struct("first_bought", "producto")))
    per_customer = first_purchases.repartition("cliente_id").groupBy("cliente_id")
    return per_customer.agg(
        count("*").alias("product_count"),
        array_join(sorted_products["producto"], separator).alias("products"),
    )


def _attributed_sales(raw_sales: DataFrame) -> DataFrame:
    """Filter to sales with a non-null customer id and timestamp."""
    return raw_sales.where(
        col("cliente_id").isNotNull() & col("fecha_venta").isNotNull()
    )


def _prepare_customers(raw_customers: DataFrame) -> DataFrame:
    return staged_customers(raw_customers).withColumnRenamed("id", "cliente_id")
