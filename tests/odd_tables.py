"""Small edge-case input tables that satisfy only their key and not-null constraints.

All names, sales and malformed lines are synthetic test data.
"""

import random
from datetime import UTC, datetime, timedelta

from tests.support import day, parse_timestamp, parse_decimal
from tillhouse import tables

MAX_PRICE = "9999999999.99"

NAMES = [
    None,
    "",
    "   ",
    "SIN NOMBRE",
    " d'ALBO ruz-PELA",
    "ana  MARÍA ",
    "ana maría",
    "ana marí",
    "\tjo\u00a0se",
    "e\u0301va",
    "ПЁТР ильич",
    "🙂 sol",
    "ǆuro",
    "x" * 150,
]
CHANNELS = [None, "", " ", "WEB", " web ", "web\t", "Tienda", "y" * 60]
PRODUCTS = [
    None,
    "",
    "  ",
    "Mesa",
    " mesa ",
    "MESA",
    "mesa\u00a0",
    "ñu",
    "🙂",
    "\uffee",
    "a | b",
]
QUANTITIES = [None, 0, 1, 1, 1, 2, -1, 7]
PRICES = [
    None,
    "0.00",
    "0.01",
    "0.02",
    "0.03",
    "-5.00",
    "1.00",
    "10.00",
    "10.00",
    "100.00",
]
CUSTOMERS = [None, -7, 0, 2**62, 999, *[1] * 12, *range(2, 18)]

SALE_TIMES = [
    None,
    "1899-12-30 10:00",
    "1900-01-01 00:00",
    "2024-02-29 23:59:59.999999",
    "2024-03-01 00:00",
    "2024-03-10 02:30",
    "2024-12-31 12:00",
    "2025-06-15 23:59:59",
    "2025-06-16 00:00",
    "2025-07-31 08:00",
    "2025-08-01 00:00",
    "2025-09-10 23:59:59",
    "2025-09-12 09:00",
    "2025-09-13 00:00",
    "2025-09-14 14:00",
]
LATER_TIMES = [
    "2025-08-20 10:00",
    "2025-09-15 10:00",
    "2025-09-16 10:00",
    "2025-09-18 10:00",
]
ARRIVAL_TIMES = [
    "2025-09-14 15:00",
    "2025-09-14 23:59:59.999999",
    "2025-09-15",
    "2025-09-18 12:00",
]
LOADED_DAYS = [
    "2025-06-01",
    "2025-06-08",
    "2025-07-06",
    "2025-08-26",
    "2025-08-27",
    "2025-08-28",
]
OTHER_DAYS = [
    "1899-12-30",
    "1900-01-01",
    "2025-07-01",
    "2025-08-29",
    "2025-09-18",
    "2099-12-31",
]

LINES = [
    None,
    "",
    ";;;;;",
    "id;cliente_id;fecha_venta;producto;cantidad;precio_unitario",
    "1;2;2025-09-01 10:00:00;mesa;1;10.5",
    "01;2;2025-09-01 10:00:00;mesa;1;10.50",
    "2;;;;;",
    "3;1;20250901; Silla ;-2;-0.5",
    "3;1;2025-09-01 00:00:00; Silla ;-2;-0.50",
    "4;1;20250901;a;1;1",
    "4;1;20250901;a;2;1",
    "5;1;20250230;a;1;1",
    "5;1;20240229;a;1;1",
    "6;1;2025-09-01 24:00:00;a;1;1",
    "7;1;2025-09-01 10:00:60;a;1;1",
    "8;1;2025-9-1 10:00:00;a;1;1",
    "9;1;00000101;a;1;1",
    "10;1;15821010;a;1;1",
    "11;1;2025-03-09 02:30:00;a;1;1",
    "12;1;;a;1234567890;1",
    "13;1;;a;1;12345678901",
    "14;1;;a;1;1,5",
    "15;1;;a;1;1.",
    "16;1;;a;+1;1",
    "17;1;;a; 1;1",
    "١٨;1;;a;1;1",
    "-19;1;;a;1;1",
    "20;1;;a;1;1;",
    "21;1;;a;1",
    "999999999999999999;1;;a;-0;9999999999.99",
    "1000000000000000000;1;;a;1;1",
    f"22;1;;{'🙂' * 100};1;1",
    f"23;1;;{'a' * 101};1;1",
    '24;1;;"a;1;1',
    "25;1;;a;1;1\n",
    "26;1;;a;1;1\r\n27;1;;b;1;1",
]


def generate_input_rows(seed=7):
    """Generate edge-case rows for every input table, keyed by table."""
    rng = random.Random(seed)
    pick = rng.choice

    def random_customer():
        signup_time = parse_timestamp(pick(SALE_TIMES))
        return (
            pick(NAMES),
            signup_time and signup_time + timedelta(pick([0, 30, 31])),
            pick(CHANNELS),
        )

    def random_sale(times=SALE_TIMES):
        sale_time = parse_timestamp(pick(times))
        price = parse_decimal(pick(PRICES))
        return pick(CUSTOMERS), sale_time, pick(PRODUCTS), pick(QUANTITIES), price

    def random_sale_row(days):
        amount = parse_decimal(pick([*PRICES[1:], MAX_PRICE]))
        return (
            pick([1, 1, 2, 3, -4]),
            pick([-1, 5, 6, 7, 2**40]),
            day(pick(days)),
            amount,
        )

    def shuffle_with_duplicates(rows):
        return rng.sample(rows + rows[:3] + rows[:1] * 20, len(rows) + 23)

    sales = [(sale_id, *random_sale()) for sale_id in rng.sample(range(-5, 900), 400)]
    sales += [
        (1000 + n, 1, parse_timestamp("2025-09-12 09:00"), "Mesa", None, None)
        for n in range(40)
    ]
    sales.append(
        (
            2**40,
            2,
            parse_timestamp("2025-09-13 00:00"),
            "ñu",
            99,
            parse_decimal(MAX_PRICE),
        )
    )
    incoming_ids = [None, 2000, 2001, *(row[0] for row in sales[:12])]
    incoming_sales = [
        (seq, pick(incoming_ids), *random_sale()) for seq in range(40)
    ] + [(40, *sales[20])]

    loaded = [
        (sale_id, *random_sale_row(LOADED_DAYS))
        for sale_id in rng.sample(range(-70, 200), 150)
    ]
    loaded.append((2**50, *random_sale_row(LOADED_DAYS)))
    unloaded_ids = sorted(set(range(-80, 230, 3)) - {row[0] for row in loaded})
    source = loaded[30:]
    source += [
        (row[0], *random_sale_row([*LOADED_DAYS, "2025-09-02"])) for row in loaded[:25]
    ]
    source += [
        (sale_id, *random_sale_row(LOADED_DAYS + OTHER_DAYS))
        for sale_id in unloaded_ids
    ]

    feed = []
    for seq in range(120):
        arrival = parse_timestamp(pick(ARRIVAL_TIMES))
        sale_dates = [
            str(arrival.date() - timedelta(days_late)) for days_late in (0, 0, 1, 2, 60)
        ]
        row = [
            pick([*range(195, 215), 300, 300, 300]),
            1,
            5,
            day(pick(sale_dates)),
            parse_decimal(pick("12")),
        ]
        if rng.random() < 0.1:
            row[rng.randrange(5)] = None
        feed.append((seq, arrival, *row))
    for seq, (arrival, sale_id) in enumerate(
        [(16, 500), (16, 501), (17, 501)], start=200
    ):
        feed.append(
            (seq, datetime(2025, 9, arrival), sale_id, *random_sale_row(["2025-09-16"]))
        )

    updated_at = datetime(2025, 9, 1, tzinfo=UTC)
    return {
        tables.RAW_CUSTOMERS: [
            (customer_id, *random_customer())
            for customer_id in [-7, 2**62, *range(1, 60)]
        ],
        tables.RAW_SALES: sales,
        tables.INCOMING_CUSTOMERS: shuffle_with_duplicates(
            [
                (seq, pick([None, 1, 2, 999, 1000]), *random_customer())
                for seq in range(20)
            ]
        ),
        tables.INCOMING_SALES: shuffle_with_duplicates(incoming_sales),
        tables.NEW_SALES: shuffle_with_duplicates(
            [
                (
                    parse_timestamp(arrival),
                    *random_sale(SALE_TIMES + LATER_TIMES[: index + 1]),
                )
                for index, arrival in enumerate(ARRIVAL_TIMES)
                for _ in range(30)
            ]
        ),
        tables.SALE_LINES: shuffle_with_duplicates(
            [(pick("ab"), line) for line in LINES[4:] + LINES[:4]]
        )
        + [("only null", None)],
        tables.SOURCE_ROWS: source,
        tables.LOADED_ROWS: loaded,
        tables.ROW_FEED: shuffle_with_duplicates(feed),
        tables.CONTROL: [
            ("ventas_limpias ", day("2025-08-27"), updated_at),
            ("VENTAS_LIMPIAS", day("2025-08-27"), updated_at),
            ("totales_diarios", None, updated_at),
        ],
    }
