"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tillhouse.functions.dates import date_literal
from tillhouse.functions.money import money_sum
from tillhouse.models.staging import cleaned_sales
from tillhouse.sources.scratch import stage_with_metrics

NUM_SEGMENTS = 5
RFM_COLUMNS = ("recency_days", "cantidad_ventas", "total_ingresos")


def customer_segments(
    raw_sales: DataFrame,
    raw_customers: DataFrame,
    num_segments: int = NUM_SEGMENTS,
    seed: int = 1,
) -> DataFrame:
    """Cluster known customers with k-means. Segments are numbered in ascending order of revenue.

    Features are log-transformed so that outliers such as wholesalers don't each get a cluster.
    """
    rfm_df = _compute_customer_rfm(raw_sales, raw_customers)
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in RFM_COLUMNS
    ]
    feature_stats = rfm_df.agg(
        *(array(avg(x), stddev_pop(x)) for x in log_features)
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return rfm_df.withColumn("segment", lit(0))

    standardized_features = [
        (x - mean) / stddev if stddev else lit(0.0)
        for x, (mean, stddev) in zip(log_features, feature_stats, strict=True)
    ]
    features_df = rfm_df.withColumn(
        "features", array_to_vector(array(*standardized_features))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(features_df)
    centroid_revenues = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_revenue = sorted(
        range(len(centroid_revenues)), key=centroid_revenues.__getitem__
    )
    cluster_to_segment = lit(
        [
            clusters_by_revenue.index(cluster)
            for cluster in range(len(centroid_revenues))
        ]
    )
    segment = cluster_to_segment[col("prediction")].alias("segment")
    return model.transform(features_df).select(*rfm_df.columns, segment)


def _compute_customer_rfm(raw_sales: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Compute `RFM_COLUMNS` per known customer. Recency is relative to the latest sale overall."""
    known_customers_df = raw_customers.select(
        col("id").alias("cliente_id"), lit(True).alias("known")
    )
    customer_totals_df, metrics = stage_with_metrics(
        cleaned_sales(raw_sales.dropna(subset="fecha_venta"))
        .groupBy("cliente_id")
        .agg(
            F.max("fecha").alias("last_sale"),
            count("*").alias("cantidad_ventas"),
            money_sum("monto").alias("total_ingresos"),
        )
        .join(known_customers_df, "cliente_id", "left"),
        latest=F.max("last_sale"),
    )
    recency = datediff(date_literal(metrics["latest"]), "last_sale")
    return (
        customer_totals_df.where("known")
        .withColumn("recency_days", recency)
        .select("cliente_id", *RFM_COLUMNS)
    )
