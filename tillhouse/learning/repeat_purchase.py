"""Predict which customers will make a repeat purchase."""

import logging
import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    sqrt,
    struct,
    when,
)

from tillhouse.functions.dates import (
    INITIAL_WATERMARK,
    TRAILING_DAYS,
    day_of,
    days_before,
)
from tillhouse.sources.scratch import stage

log = logging.getLogger(__name__)


def predict_repeat_purchase(
    raw_sales: DataFrame, raw_customers: DataFrame, horizon: int = TRAILING_DAYS
) -> DataFrame:
    """Return each customer's purchase probability and outcome for the last `horizon` days of data.

    Those days are held out. A logistic regression is trained on the preceding period, whose labels
    were all known at the cutoff. With limited history, the training period is shortened and the
    odds are scaled up proportionally. Training and scoring features are computed in a single scan.
    """
    sales_per_day = dict(
        raw_sales.groupBy(day_of("fecha_venta").alias("day")).count().dropna().collect()
    )
    cutoff = days_before(max(sales_per_day, default=INITIAL_WATERMARK), horizon)
    period = _training_period(sales_per_day, cutoff, horizon)
    training_features = _features_as_of(days_before(cutoff, period), period, period)
    scoring_features = _features_as_of(cutoff, period, horizon)
    features_df = stage(
        raw_sales.groupBy("cliente_id")
        .agg(training_features.alias("then"), scoring_features.alias("now"))
        .join(
            raw_customers.select(col("id").alias("cliente_id")),
            "cliente_id",
            "left_semi",
        )
    )
    has_purchases = col("sales") > 0
    probability = _fit_model(
        features_df.select("then.*").where(has_purchases), stretch=horizon / period
    )
    scoring_df = features_df.select("cliente_id", "now.*").where(has_purchases)
    return scoring_df.select(
        "cliente_id", "recency_days", "bought_again", probability.alias("probability")
    )


def _training_period(
    sales_per_day: dict[date, int], cutoff: date, max_days: int
) -> int:
    """Return a label period of up to `max_days` that leaves half of past sales for features."""
    history = sorted(
        (day, sale_count) for day, sale_count in sales_per_day.items() if day <= cutoff
    )
    remaining_sales = sum(sale_count for _, sale_count in history) / 2
    for day, sale_count in history:
        remaining_sales -= sale_count
        if remaining_sales <= 0:
            return max(min((cutoff - day).days, max_days), 1)
    return max_days


def _fit_model(examples_df: DataFrame, stretch: float) -> Column:
    """Fit the model and return a probability expression over the `_features_as_of` columns.

    `stretch` is the ratio of the prediction horizon to the training period.
    """
    num_examples, num_positives = examples_df.agg(
        count("*"), count_if("bought_again")
    ).first()
    if num_positives in (0, num_examples):
        log.warning(
            "Predicting the base rate: %d of %d earlier buyers returned",
            num_positives,
            num_examples,
        )
        return lit((num_positives + 1) / (num_examples + 2))
    features = [
        log1p(name) for name in ("recency_days", "tenure_days", "sales", "recent_sales")
    ]
    features.append(sqrt("recency_days"))
    training_df = examples_df.select(
        array_to_vector(array(*features)).alias("features"),
        col("bought_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(training_df)
    terms = (
        float(weight) * x
        for weight, x in zip(model.coefficients, features, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept + math.log(stretch)))))


def _features_as_of(cutoff: date, lookback_days: int, horizon: int) -> Column:
    """Aggregate a customer's features as of `cutoff` and the label for the next `horizon` days."""
    age = datediff(lit(cutoff), day_of("fecha_venta"))
    past_sale_age = when(age >= 0, age)
    return struct(
        F.min(past_sale_age).alias("recency_days"),
        F.max(past_sale_age).alias("tenure_days"),
        count(past_sale_age).alias("sales"),
        count_if(past_sale_age < lookback_days).alias("recent_sales"),
        (count_if(age.between(-horizon, -1)) > 0).alias("bought_again"),
    )
