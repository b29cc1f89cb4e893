"""Small test tables covering edge cases. All names, codes and malformed lines are synthetic."""

import datetime as dt
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import LINE_FIELDS, TABLE_SCHEMAS

HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"

# Every cleaning rule except date validation drops at least one of these lines.
SALES_FILE = f"""{HEADER}
1001, 20b ," kid's 7"" mug, red ",2,2010-01-04 09:00:00,2.5,12.0,EIRE
1001, 20b ," kid's 7"" mug, red ",2,2010-01-04 09:00:00,2.5,12.0,EIRE
1001,10A,,4,2010-01-04 09:00:00,1.5,12.0,EIRE
1001,post,postage,1,2010-01-04 09:00:00,3.0,12.0,EIRE
C1002,20B,mug,2,2010-01-05 10:00:00,2.5,12.0,EIRE
1003,20B,mug,1,2010-01-05 11:00:00,2.5,,France
1003,10A,lamp,1,2010-01-05 11:00:00,1.5,NA,France
1004,20B,mug,0,2010-01-05 12:00:00,2.5,11.0,France
1004,10A,lamp,1,2010-01-05 12:00:00,0.0,11.0,France
1005,30C,sofa,500,2010-01-06 09:00:00,50.0,11.0,France
1005,40D,clock,3,2010-01-06 09:00:00,9.0,11.0,France
1006,20B,mug renamed,3,2010-01-03 15:00:00,2.0, 11.0 , guinea-bissau
1007,10A,lamp,5,2010-04-01 08:00:00,2.0,12.0,france
"""

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<int>": pa.list_(pa.int32()),
}

# This local time falls in a daylight saving gap in the test session's time zone.
_DST_GAP_TIME = dt.datetime(2023, 3, 12, 2, 30)

_EDGE_CASE_VALUES = {
    "invoice_id": [None, "", "c7", " C7", "C", "7 "],
    "stock_code": [None, "", " ", "post", " m\t", "Bank Charges", "p1\xa0", " P2"],
    "description": [
        None,
        "",
        "\t",
        "unknown",
        "kid's 7\" mug, red\\",
        "two\nlines",
        " piñón ",
        "TEA CUP \U0001f375",
    ],
    "quantity": [None, 0, -4, 900, 3_000_000_000],
    "invoice_date": [
        None,
        "",
        "2023-02-30 10:00:00",
        "2023-03-01",
        "2023-03-01T10:00:00",
        "2023-03-01 24:00:00",
    ],
    "unit_price": [None, float("nan"), 0.0, -0.0, -1.5, 0.001, 800.0],
    "customer_id": [None, "", " ", "1", " 1.0\xa0"],
    "country": [
        None,
        "",
        " u.r.t.",
        "COSTA D'UMBRA",
        "île dorvan\t",
        "upper-marrow",
        "zone 4b",
    ],
}

_MALFORMED_LINES = [
    "",
    " ",
    HEADER,
    '1,P1,"never closed,1,2023-03-01 10:00:00,1.5,1.0,Eskar',
    '1,P1,"closed by a doubled quote"",1,2023-03-01 10:00:00,1.5,1.0,Eskar',
    '1,P1,7" plain,1,2023-03-01 10:00:00,1.5,1.0,"Eskar',
    '1,P1,"quoted" and more,+2,2023-03-01 10:00:00,.5,"NA",""',
    "1,P1,comma, unquoted,1,2023-03-01 10:00:00,1.5,1.0,Eskar",
    "1,P1,cut off",
    "1,P1,back\\slash\x85,3 pcs,2023-03-01 10:00:00,1.5,1.0,Eskar",
    "1,P1,too big,9223372036854775808,2023-03-01 10:00:00,1.5,1.0,Eskar",
    "1,P1,fraction,2.0,2023-03-01 10:00:00,1.5,1.0,Eskar",
    "1,P1,sign,1,2023-03-01 10:00:00,£1.5,1.0,Eskar",
    "1,P1,endless,1,2023-03-01 10:00:00,1e999,1.0,Eskar",
    "1,P1,endless,1,2023-03-01 10:00:00,Infinity,1.0,Eskar",
    "1,P1,suffix,1,2023-03-01 10:00:00,1.5d,1.0,Eskar",
    "#N/A,None,null,n/a,<NA>,-nan,#N/A N/A,",
]


def arrow_table(rows: Sequence[Sequence], columns: Mapping[str, str]) -> pa.Table:
    """Build an Arrow table from rows and a mapping of column names to Spark types."""
    values = {name: [row[index] for row in rows] for index, name in enumerate(columns)}
    return pa.table(
        {
            name: pa.array(values[name], _ARROW_TYPES[dtype])
            for name, dtype in columns.items()
        }
    )


def make_df(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """Build a DataFrame from rows. ``schema`` is a table name or a DDL string such as ``a int, b string``."""
    columns = TABLE_SCHEMAS.get(schema) or dict(
        column.split() for column in schema.split(",")
    )
    return spark.createDataFrame(
        arrow_table(rows, columns), ", ".join(map(" ".join, columns.items()))
    )


def line(src_order: int, **overrides: object) -> tuple:
    """Build an invoice line from valid defaults and the given field overrides."""
    defaults = ("1", "P1", "Tea cup", 2, "2023-03-01 10:00:00", 1.5, "1.0", "Eskar")
    return (src_order, *(dict(zip(LINE_FIELDS, defaults)) | overrides).values())


def feed_row(
    src_order: int, received_at: str = "2023-03-01 12:00:00", **overrides: object
) -> tuple:
    """Build an invoice feed row from valid defaults and the given field overrides."""
    return (
        src_order,
        dt.datetime.fromisoformat(received_at),
        *line(src_order, **overrides)[1:],
    )


def fact_row(
    invoice: str | None,
    product: int,
    customer: int = 1,
    day: int = 1,
    region: int = 1,
    quantity: int = 1,
    price: float = 2.0,
) -> tuple:
    """Build a fact table row whose invoice total equals its own revenue."""
    revenue = quantity * price
    measures = (revenue, revenue * 0.6, revenue * 0.4, 0.4, revenue)
    return (invoice, product, customer, day, region, quantity, price, *measures)


def date_row(key: int, date: dt.date) -> tuple:
    """Build a date dimension row."""
    quarter = (date.month + 2) // 3
    week = date.isocalendar().week
    return (key, date, date.year, date.month, quarter, week, f"{date:%A}", f"{date:%B}")


def write_tables(data_dir: Path, **tables: Sequence[Sequence]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, columns in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), columns), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate all input tables with nulls, duplicates, ties, orphan rows, skewed keys and boundary values."""
    rng = random.Random(7)
    delays = [
        -0.5,
        0,
        60,
        86400,
        86400.5,
        86401,
        48.5 * 3600 - 1,
        48.5 * 3600,
        49 * 3600,
        90 * 86400,
    ]
    feed = []
    for src_order, *fields in _make_invoice_lines(rng, 60):
        has_valid_date = fields[4] not in _EDGE_CASE_VALUES["invoice_date"]
        sold_at = (
            dt.datetime.fromisoformat(fields[4]) if has_valid_date else _DST_GAP_TIME
        )
        feed.append(
            (src_order, sold_at + dt.timedelta(seconds=rng.choice(delays)), *fields)
        )
    return {
        "invoice_lines": _make_invoice_lines(rng, 130),
        "invoice_feed": feed + rng.choices(feed, k=25),
        "invoice_csv": _make_csv_lines(rng),
        "slicer_choices": [
            (1, None, None, None),
            (2, [], [], []),
            (3, [None], None, None),
            (4, ["Eskar", "Eskar", None, "eskar"], [2021, 2021], []),
            (5, ["Nowhere"], None, [1]),
            (6, None, [2020, 2022, None], [12, 1, 13]),
            (7, ["U.R.T.", ""], None, [1, 2, 3]),
            (8, None, None, [None]),
        ],
        **_make_warehouse(rng),
        "product_costs": _make_costs(rng),
        "erasure_requests": [
            (request_id, customer_id, _DST_GAP_TIME)
            for request_id, customer_id in enumerate(
                [" 1.0\xa0", "1.0", "3", "50.0", "", None, "ERASED", "nobody"]
            )
        ],
    }


def _make_invoice_lines(rng: random.Random, num_invoices: int) -> list[tuple]:
    rows, prices = [], [1.15, 2.55, 4.2]
    for invoice_num in range(num_invoices):
        offset = dt.timedelta(
            days=rng.choice([-400, -200, -72, -30, 0, 30]),
            seconds=rng.choice([0, 1800, 3601, 5400]),
        )
        invoice_id = f"C{invoice_num}" if rng.random() < 0.25 else str(invoice_num)
        customer = rng.choice(["1.0", "1.0", f"{rng.randrange(9)}.0"])
        country = rng.choice(["Eskar", "Eskar", "Veldoria"])
        items = [
            (
                f"P{product}",
                f"tea cup {product + rng.choice([0, 0, 0, 3])}",
                rng.randint(1, 9),
                rng.choice(prices),
            )
            for product in rng.choices([1, 1, 1, *range(12)], k=rng.randint(1, 7))
        ]
        for suffix, delay in [("", 0), ("b", 1800), ("c", 3601)][
            : 3 if invoice_num % 20 == 0 else 1
        ]:
            invoice_date = str(_DST_GAP_TIME + offset + dt.timedelta(seconds=delay))
            for code, description, quantity, price in items:
                quantity *= rng.choice([-1, -1, 1]) if invoice_id.startswith("C") else 1
                row = (
                    invoice_id + suffix,
                    code,
                    description,
                    quantity,
                    invoice_date,
                    price,
                    customer,
                    country,
                )
                fields = dict(zip(LINE_FIELDS, row))
                edge_case_fields = (
                    name
                    for name in _EDGE_CASE_VALUES
                    if invoice_num % 20 and rng.random() < 0.07
                )
                overrides = {
                    name: rng.choice(_EDGE_CASE_VALUES[name])
                    for name in edge_case_fields
                }
                rows.append(tuple((fields | overrides).values()))
    rows += rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 20
    rng.shuffle(rows)
    return [
        (src_order, *row)
        for src_order, row in zip(rng.sample(range(-50, 5000), len(rows)), rows)
    ]


def _make_costs(rng: random.Random) -> list[tuple]:
    codes = ["P1", " p1\t", "P2", "P3", "P4", "P99", "", " ", None]
    dates = [
        None,
        *(dt.date(2020, 12, 26) + dt.timedelta(day) for day in (2, 5, 5, 200, 500)),
    ]
    amounts = [0.5, 0.9, 1.7, 30.0, 0.0, -1.0, float("nan"), float("inf"), None]
    return [
        (cost_id, *map(rng.choice, (codes, dates, amounts)))
        for cost_id in rng.sample(range(900), 90)
    ]


def _make_csv_lines(rng: random.Random) -> list[tuple]:
    def to_csv(fields: Sequence, quote_all: bool = False) -> str:
        texts = (
            "" if value is None else str(value).replace("\n", " ") for value in fields
        )
        return ",".join(
            '"' + text.replace('"', '""') + '"' if quote_all or "," in text else text
            for text in texts
        )

    columns = HEADER.split(",")
    lines_by_file = {
        "b.csv": [
            HEADER,
            *_MALFORMED_LINES,
            *(to_csv(row[1:]) for row in _make_invoice_lines(rng, 12)),
            "",
        ],
        "B shop+%20é/1.csv.gz": [
            to_csv(columns[::-1], True),
            *(to_csv(row[:0:-1], True) for row in _make_invoice_lines(rng, 8)),
        ],
        "_a.csv": [
            to_csv([f" {name.upper()}\t" for name in columns]),
            *(to_csv(row[1:]) for row in _make_invoice_lines(rng, 5)),
        ],
        "only header.csv": [HEADER],
        "extra column.csv": [f"{HEADER},Note", to_csv(line(1)[1:]) + ",note", ""],
        "twice.csv": [HEADER.replace("Price", "Quantity"), to_csv(line(1)[1:])],
        "no header.csv": ["", HEADER],
        "marked [utf-8].csv": [
            f"\xef\xbb\xbf{HEADER}",
            *(to_csv(line(1, invoice_id=name)[1:]) for name in "ab"),
        ],
        "returns.csv": [HEADER, to_csv(line(1, invoice_id="C1")[1:])],
    }
    rows = [
        (name, 5 + 3 * index, text.encode("latin-1", "replace"))
        for name, lines in lines_by_file.items()
        for index, text in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def _make_warehouse(rng: random.Random) -> dict[str, list[tuple]]:
    days = [
        *range(12),
        *rng.sample(range(12, 300), 50),
        *rng.sample(range(370, 760), 50),
    ]
    facts = []
    for invoice_num in range(160):
        invoice = rng.choice([str(invoice_num)] * 12 + ["0", None, ""])
        customer = rng.choice([1, rng.randrange(-1, 24)])
        day, region = rng.choice([*days, 999]), rng.choice([1, 1, *range(7)])
        for product in [1, 2, 3, 4][: rng.choice([0, 0, 0, 4])] + rng.choices(
            range(-1, 30), k=rng.randint(1, 12)
        ):
            row = fact_row(
                invoice,
                product,
                customer,
                day,
                region,
                rng.randint(1, 3),
                rng.choice([1.15, 2.3, 0.35]),
            )
            facts.append(
                row
                if rng.random() < 0.9
                else (*row[:7], 2.3, *row[8:11], rng.choice([None, 5.0]))
            )
    facts += [
        fact_row("alone", 77, customer=77),
        fact_row(None, 78, customer=78),
        *rng.choices(facts, k=60),
    ]
    facts.append(fact_row("3", 2, day=999))
    facts += [
        fact_row("offer", 79, day=day, price=price)
        for day, price in enumerate([2.0, 2.0, 1.5, 1.5, 2.0])
    ]
    descriptions = [
        "UNKNOWN",
        "",
        " padded ",
        'a "b", c',
        "back\\",
        "it's\\'",
        "cr\rlf\r\nlf\n",
        "#1 PIÑÓN 🍵",
        "NA",
    ]
    return {
        "fact_ventas": facts,
        "dim_fecha": [
            date_row(day, dt.date(2020, 12, 26) + dt.timedelta(day))
            for day in [*days, 900]
        ],
        "dim_producto": [
            *((key, f"P{key}", text) for key, text in enumerate(descriptions)),
            *((key, None, "TEA CUP " * 5000) for key in (21, 20)),
            (40, "", "TEA POT"),
        ],
        "dim_cliente": [
            (1, "1.0", "Eskar"),
            (2, "", None),
            (3, "3.0", "U.R.T."),
            (50, "50.0", ""),
        ],
        "dim_region": [
            (1, "Eskar"),
            (2, "U.R.T."),
            (3, None),
            (4, ""),
            (5, "Veldoria"),
            (9, "Île Dorvan"),
        ],
    }
