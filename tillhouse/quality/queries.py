"""Entry points that run the data quality checks on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.reports import with_labels, union_all
from tillhouse.quality import completeness, freshness, keys, lateness, values
from tillhouse.sources.inputs import (
    AS_OF,
    read_with_file_schema,
    read_input,
    read_inputs,
)
from tillhouse.tables import (
    CONTROL,
    DAILY_TOTALS,
    LOADED_ROWS,
    NEW_SALES,
    INCOMING_CUSTOMERS,
    INCOMING_SALES,
    RAW_CUSTOMERS,
    RAW_SALES,
    ROW_FEED,
    SOURCE_ROWS,
)


def check_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source and target row counts and the target's date range.

    This is a one-row post-load summary. Matching counts do not guarantee matching rows; use
    `reconcile_rows` to verify that.
    """
    return completeness.load_summary(
        *read_inputs(spark, data_dir, SOURCE_ROWS, LOADED_ROWS)
    )


def check_load_gate(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Check whether the loaded rows are fresh and complete enough for downstream jobs.

    Returns one row per check, with the observed value (`found`), the threshold (`allowed`) and
    whether it `passed`.
    """
    return completeness.run_quality_checks(
        *read_inputs(spark, data_dir, SOURCE_ROWS, LOADED_ROWS), today
    )


def check_rows_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily source and target row counts, newest first.

    A positive `shortfall` suggests late-arriving rows; a negative one suggests source deletions.
    """
    return completeness.rows_per_day(
        *read_inputs(spark, data_dir, SOURCE_ROWS, LOADED_ROWS)
    )


def check_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in the target, with the source row count for each.

    A gap with no source rows means the shop was closed. Any other indicates an incomplete load.
    """
    return completeness.find_missing_days(
        *read_inputs(spark, data_dir, SOURCE_ROWS, LOADED_ROWS)
    )


def check_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find id gaps in the target, with the number of missing ids available in the source.

    Ids are assigned sequentially, so an id missing from both tables was lost or deleted upstream.
    """
    return completeness.find_id_gaps(
        *read_inputs(spark, data_dir, SOURCE_ROWS, LOADED_ROWS)
    )


def check_rerun_is_noop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each append rule would insert and leave missing over two consecutive runs.

    This is a dry run. A `second_run` above 0 means the rule is not idempotent. `left_missing`
    counts rows that only a more thorough rule can load.
    """
    return completeness.append_dry_run(
        *read_inputs(spark, data_dir, SOURCE_ROWS, LOADED_ROWS)
    )


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every id that differs between source and target, with the type of mismatch.

    The next load picks up 'pending' rows but not 'missed' rows, which are dated on or before the
    watermark. 'deleted' and 'changed' rows require a repair.
    """
    return completeness.reconcile(
        *read_inputs(spark, data_dir, SOURCE_ROWS, LOADED_ROWS)
    )


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose row count suggests a partial or duplicate load.

    A day is 'low' below half, and 'high' above twice, the mean for the same weekday over the
    previous four weeks. Days with no rows are also evaluated.
    """
    return completeness.volume_alerts(read_input(spark, data_dir, LOADED_ROWS))


def daily_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose totals omit sales that arrived too late for the incremental refresh.

    Each row compares the totals after an incremental refresh with those after a full refresh.
    """
    return lateness.daily_drift(*read_inputs(spark, data_dir, RAW_SALES, NEW_SALES))


def check_day_loaded(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Report whether each sales table has rows for today and how many days behind it is.

    Future-dated rows are counted separately so they cannot make a stale table look fresh.
    """
    report = []
    for table in (RAW_SALES, NEW_SALES, SOURCE_ROWS, LOADED_ROWS):
        status = freshness.daily_load_status(
            read_input(spark, data_dir, table), table.date_column, today
        )
        report.append(with_labels(status, table_name=table.name))
    return union_all(report)


def check_recent_activity(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Count sales dated 90 days before `today` or later.

    The mart's window is anchored to the data, which hides staleness. This one is anchored to
    `today`.
    """
    return freshness.recent_activity(read_input(spark, data_dir, RAW_SALES), today)


def watermark_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored or derived watermark with its backlog of source rows and days.

    The row load is reported twice, from its target and from its control row, to expose any lag
    between the two.
    """
    control, target = read_inputs(spark, data_dir, CONTROL, LOADED_ROWS)
    rows_process = LOADED_ROWS.name
    totals_process = DAILY_TOTALS.name
    watermarks = [
        (
            rows_process,
            "target",
            SOURCE_ROWS,
            freshness.derived_watermark(target, "fecha"),
        ),
        (
            rows_process,
            "control",
            SOURCE_ROWS,
            freshness.control_watermark(control, rows_process),
        ),
        (
            totals_process,
            "control",
            RAW_SALES,
            freshness.control_watermark(control, totals_process),
        ),
    ]
    report = []
    for process, origin, table, watermark in watermarks:
        source = read_input(spark, data_dir, table)
        backlog = freshness.backlog(source, table.date_column, watermark)
        report.append(with_labels(backlog, proceso=process, origin=origin))
    return union_all(report)


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of arrival delays, for sizing the incremental refresh overlap.

    There is one row per delay in days. `share_within` is the cumulative share of sales.
    """
    return lateness.lateness_profile(read_input(spark, data_dir, NEW_SALES))


def overlap_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare incremental refresh overlaps by rows read and sales missed.

    Returns one row per overlap from 0 to 90 days, assuming one refresh per delivery of new sales.
    """
    return lateness.overlap_tradeoff(
        *read_inputs(spark, data_dir, RAW_SALES, NEW_SALES)
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids in the feed that are null, duplicated or already in the target.

    Any of these would make an append fail. A valid feed returns no rows.
    """
    return keys.find_key_violations(
        *read_inputs(spark, data_dir, ROW_FEED, LOADED_ROWS)
    )


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the upsert action for each incoming sales message.

    A message is 'rejected' if it has no id and 'superseded' if a later one has the same id. The
    rest are 'insert', 'update' or 'unchanged'. The sales table is not modified.
    """
    return keys.preview_upsert(*read_inputs(spark, data_dir, INCOMING_SALES, RAW_SALES))


def check_orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales with a null or unknown customer, by customer id.

    No foreign key is enforced, so reports that join sales to customers silently drop these rows.
    """
    return keys.orphan_sales(*read_inputs(spark, data_dir, RAW_SALES, RAW_CUSTOMERS))


def check_feed_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the target table's constraints per feed and column.

    Values are counted as `missing`, `too_long` or `out_of_range`. The last applies when a producer
    writes wider types than the target schema.
    """
    feeds = {
        INCOMING_CUSTOMERS: RAW_CUSTOMERS,
        INCOMING_SALES: RAW_SALES,
        ROW_FEED: LOADED_ROWS,
    }
    report = []
    for feed, table in feeds.items():
        violations = values.count_constraint_violations(
            read_with_file_schema(spark, data_dir, feed), table
        )
        report.append(with_labels(violations, feed=feed.name))
    return union_all(report)


def duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sales recorded under different ids.

    Duplicates match on customer, timestamp, cleaned product, quantity and price. Each is listed
    with the lowest id in its group and the amount by which it inflates the totals.
    """
    return values.duplicate_sales(read_input(spark, data_dir, RAW_SALES))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose price differs from the product's median by a factor of ten or more.

    Most are misplaced decimal points. The median is exact and excludes non-positive prices.
    """
    return values.price_outliers(read_input(spark, data_dir, RAW_SALES))
