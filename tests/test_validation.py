"""Sales with an unknown customer stay quarantined until that customer is loaded."""

from tests.shop import CUSTOMERS
from tests.support import (
    assert_rows,
    make_df,
    parse_timestamp,
    make_sale,
    overwrite_table,
)
from tillhouse.plans import drills
from tillhouse.plans.validation import reprocess_quarantined_sales, route_sales
from tillhouse.tables import NEW_SALES, RAW_CUSTOMERS, REJECTED_SALES, STAGED_SALES


def make_incoming_sale(sale_time, customer_id):
    return (
        parse_timestamp("2025-09-14 10:00"),
        *make_sale(None, sale_time, customer=customer_id)[1:],
    )


def test_quarantined_sales_are_reprocessed_exactly_once_after_failure(spark, warehouse):
    early_sale = make_incoming_sale("2025-09-14", 2)
    undated_sale = make_incoming_sale(None, 2)
    orphan_sale = make_incoming_sale("2025-09-14", 9)
    incoming_df = make_df(
        spark,
        NEW_SALES,
        [
            make_incoming_sale("2025-09-13", 1),
            early_sale,
            early_sale,
            undated_sale,
            orphan_sale,
        ],
    )
    overwrite_table(warehouse, RAW_CUSTOMERS, CUSTOMERS[:1])
    with warehouse.change() as txn:
        assert route_sales(txn, incoming_df) == 1

    overwrite_table(warehouse, RAW_CUSTOMERS, CUSTOMERS)
    with drills.stop_after_writing(warehouse, STAGED_SALES) as failing_warehouse:
        reprocess_quarantined_sales(failing_warehouse)
    assert reprocess_quarantined_sales(warehouse) == 2
    assert_rows(warehouse.read(STAGED_SALES).select("cliente_id"), [(1,), (2,), (2,)])
    still_quarantined = [(*undated_sale, "no_date"), (*orphan_sale, "unknown_customer")]
    assert_rows(warehouse.read(REJECTED_SALES), still_quarantined)

    version = warehouse.snapshot().version
    assert reprocess_quarantined_sales(warehouse) == 0
    assert warehouse.snapshot().version == version
