"""Top-k reports. Rows are limited before ranking, so no task sorts an entire group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, dense_rank, desc


def select_top_k(
    df: DataFrame, value_col: str, tiebreak_col: str, k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows by value, overall or `per` group, dense-ranked in `ranking_top`.

    Ties at the cutoff are broken by ascending `tiebreak_col`. A dense rank depends only on the
    preceding rows, so limiting first does not change it. Spark limits each task to `k` rows per
    group before the shuffle.
    """
    sort_order = [desc(value_col), asc(tiebreak_col)]
    if per:
        row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*sort_order))
        top_k = (
            df.withColumn("_place", row_number).where(col("_place") <= k).drop("_place")
        )
    else:
        top_k = df.orderBy(*sort_order).limit(k)
    rank = dense_rank().over(Window.partitionBy(*per).orderBy(desc(value_col)))
    return top_k.withColumn("ranking_top", rank.cast("bigint"))
