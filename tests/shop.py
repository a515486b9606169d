"""Synthetic shop data, small enough to compute every expected result by hand."""

from tests.support import day, parse_timestamp, make_sale, make_sale_row

TODAY = day("2025-09-18")

CUSTOMERS = [
    (1, "ANA", parse_timestamp("2024-01-10 14:32"), "WEB"),
    (2, "juan p.", parse_timestamp("2024-01-11 11:00"), "Referido"),
]
SALES = [
    make_sale(1001, "2024-02-01 10:05", "50.00", product="teclado"),
    make_sale(1002, "2024-02-15 09:10", "30.00", quantity=2, product="mouse"),
    make_sale(1003, "2024-02-20 13:00", "200.00", customer=2, product="monitor"),
]

# Input for the row-level load tests: three days with three rows each.
ROWS = [
    make_sale_row(1, "2025-09-16", "120.00", 1, 101),
    make_sale_row(2, "2025-09-16", "75.50", 2, 103),
    make_sale_row(3, "2025-09-16", "43.20", 1, 102),
    make_sale_row(4, "2025-09-17", "210.00", 3, 101),
    make_sale_row(5, "2025-09-17", "30.00", 2, 104),
    make_sale_row(6, "2025-09-17", "99.90", 4, 102),
    make_sale_row(7, "2025-09-18", "15.00", 1, 101),
    make_sale_row(8, "2025-09-18", "65.75", 5, 105),
    make_sale_row(9, "2025-09-18", "180.00", 3, 103),
]
