"""Builders for small test datasets. All customers, ids and texts, including malformed ones, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq


def _string_fields(*names: str) -> list[tuple[str, pa.DataType]]:
    return [(name, pa.string()) for name in names]


ORIGIN = date(2020, 1, 1)
SCHEMAS = {
    "purchases": [
        ("t_dat", pa.date32()),
        ("customer_id", pa.int64()),
        ("article_id", pa.int64()),
        ("price", pa.float32()),
        ("sales_channel_id", pa.int8()),
    ],
    "customers": [
        ("customer_id", pa.int64()),
        ("age", pa.float32()),
        *_string_fields("member_status", "newsletter", "postal_hash"),
    ],
    "articles": [
        ("article_id", pa.int64()),
        *_string_fields(
            "product_code",
            "prod_name",
            "product_type_name",
            "department_name",
            "colour_group_name",
            "description",
        ),
    ],
    "served_lists": [("customer_id", pa.int64()), ("preds", pa.list_(pa.int64()))],
    "raw_purchases": _string_fields(
        "t_dat", "customer_id", "article_id", "price", "sales_channel_id", "source_file"
    ),
    "raw_customers": _string_fields(
        "customer_id", "age", "member_status", "newsletter", "postal_hash"
    ),
    "raw_articles": [("record_no", pa.int64()), ("csv_record", pa.string())],
    "raw_submission": _string_fields("customer_id", "prediction"),
}

Tables = dict[str, list[tuple]]


def make_date(week: int, weekday: int = 0) -> date:
    return ORIGIN + timedelta(weeks=week, days=weekday)


def make_raw_customer_id(customer_id: int, prefix: str = "ab") -> str:
    """Return a 64-character hash whose compact key is `customer_id`."""
    return prefix * 24 + f"{customer_id % 2**64:016x}"


def write_table(path: Path, name: str, rows: Sequence[tuple]) -> None:
    schema = pa.schema(SCHEMAS[name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_data_folder(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every table to `folder` as Parquet. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_tiny_tables() -> Tables:
    """Build tables with history through week 7 and purchases just inside and outside the 2, 4 and 6 week windows."""
    purchases = [
        (make_date(0), 1, 101, 0.5, 1),
        (make_date(0, 6), 5, 106, 0.25, 2),
        (make_date(1), 2, 106, 0.75, 1),
        (make_date(2), 2, 101, 0.25, 2),
        (make_date(3, 6), 2, 102, 0.5, 2),
        (make_date(4), 1, 102, 0.125, 2),
        (make_date(4), 1, 102, 0.125, 2),
        (make_date(5, 6), 5, 102, 0.5, 1),
        (make_date(6), 5, 103, 0.125, 1),
        (make_date(6, 1), 3, 103, 0.125, 2),
        (make_date(7), 3, 104, 1.0, 2),
        (make_date(7, 6), 5, 103, 0.5, 2),
        (make_date(8), 1, 101, 0.5, 1),
        (make_date(8), 1, 101, 0.5, 1),
        (make_date(8), 1, 105, 0.25, 1),
        (make_date(8, 1), 2, 106, 0.5, 2),
        (make_date(8, 1), 3, 102, 0.5, 2),
        (make_date(8, 1), 4, 104, 1.0, 2),
    ]
    ages = {1: 25, 2: None, 3: 40, 4: 31, 5: 58, 6: 19}
    attributes = {
        101: ("Trousers", "Denim", "Blue"),
        102: ("Trousers", "Casual", "Black"),
        103: ("Top", "Casual", "Black"),
        104: ("Top", "Jersey", None),
        105: ("Dress", "Jersey", "Blue"),
    }
    return {
        "purchases": purchases,
        "customers": [
            (customer, age, None, None, None) for customer, age in ages.items()
        ],
        "articles": [
            (article, None, None, *values, None)
            for article, values in attributes.items()
        ],
    }


def make_loyal_customer_tables(num_customers: int = 240, num_weeks: int = 10) -> Tables:
    """Build tables with a learnable signal.

    Each customer buys three of 200 articles per week, picking their preferred product type 80% of the time
    and a random type otherwise.
    """
    rng = random.Random(3)
    purchases = []
    for customer in range(num_customers):
        for week in range(num_weeks):
            for _ in range(3):
                product_type = (
                    customer % 10 if rng.random() < 0.8 else rng.randrange(10)
                )
                purchases.append(
                    (
                        make_date(week, rng.randrange(7)),
                        customer,
                        product_type * 20 + rng.randrange(20),
                        9.5,
                        1,
                    )
                )
    return {
        "purchases": purchases,
        "customers": [
            (customer, rng.choice([None, 20, 40]), None, None, None)
            for customer in range(num_customers)
        ],
        "articles": [
            (article, None, None, f"type {article // 20}", "all", None, None)
            for article in range(200)
        ],
    }


def to_raw_tables(tables: Tables) -> Tables:
    """Convert typed tables to their raw input format."""

    def to_string(value: object) -> str | None:
        return None if value is None else str(value)

    return {
        "raw_purchases": [
            (
                str(purchase_date),
                make_raw_customer_id(customer),
                f"{article:010d}",
                to_string(price),
                to_string(channel),
                f"till_{purchase_date}.csv",
            )
            for purchase_date, customer, article, price, channel in tables["purchases"]
        ],
        "raw_customers": [
            (make_raw_customer_id(customer), to_string(age), *rest)
            for customer, age, *rest in tables["customers"]
        ],
        "raw_articles": [
            (record_no, csv_record(row))
            for record_no, row in enumerate(tables["articles"])
        ],
        "raw_submission": [
            (make_raw_customer_id(customer), "0000000001")
            for customer, *_ in tables["customers"]
        ],
    }


def csv_record(fields: Sequence) -> str:
    texts = ("" if field is None else str(field) for field in fields)
    return ",".join(
        '"' + text.replace('"', '""') + '"' if set(text) & set('",\r\n') else text
        for text in texts
    )


EDGE_CASE_TEXTS = [
    "Ink",
    "ink",
    "Ink ",
    "",
    None,
    "Rosé",
    "Rosé",
    'a "b", c',
    "x\\",
    "two\r\nlines\n",
    "\U0001f457",
]
EDGE_CASE_FIELDS = {
    "t_dat": [
        "2021-02-29",
        "2020-02-29",
        "2021-1-05",
        "2021-03-01\n",
        " 2021-03-01",
        "0000-01-01",
        "2019-12-20",
        "",
        None,
    ],
    "customer_id": [
        make_raw_customer_id(7).upper(),
        make_raw_customer_id(7, "cd"),
        make_raw_customer_id(7) + "\n",
        make_raw_customer_id(7)[1:],
        make_raw_customer_id(7, "zz"),
        "",
        None,
    ],
    "article_id": [
        "7",
        "2147483647",
        "2147483648",
        "00000000007",
        "+7",
        "-7",
        "7.0",
        "٧",
        "7\n",
        "",
        None,
    ],
    "price": [
        "1e2",
        "-3",
        "1E-2",
        "1e+39",
        "1e-60",
        ".5",
        "5.",
        "+5",
        "NaN",
        "Infinity",
        "1,5",
        "1f",
        "1 ",
        "",
        None,
    ],
    "sales_channel_id": [
        "-128",
        "127",
        "128",
        "-0",
        "0000000000002",
        "+1",
        "1.0",
        "web",
        "",
        None,
    ],
}


def make_edge_case_tables() -> Tables:
    """Build skewed tables with a hot customer, a hot article, a heavily duplicated row, empty weeks and many ties."""
    rng = random.Random(11)
    customer_ids = [
        -(2**63),
        2**63 - 1,
        0,
        -1,
        *(rng.getrandbits(64) - 2**63 for _ in range(66)),
    ]
    hot_customer = customer_ids[0]
    article_ids = [*range(1, 400), 2**40]
    weeks = [0, 1, 7, 8, 9, 30, 48, 52, 53, 54, 55, 56, 58, 59, 61]

    def make_purchase(customer: int, week: int, article: int) -> tuple:
        weekday = rng.choice([0, 1, 3]) if week == weeks[-1] else rng.randrange(7)
        price = None if article % 17 == 0 else rng.choice([None, 1.25, 19.95, -4.0])
        return (
            make_date(week, weekday),
            customer,
            article,
            price,
            rng.choice([None, 1, 2, 2, -7]),
        )

    def sample_skewed_article() -> int:
        return (
            5
            if rng.random() < 1 / 3
            else article_ids[int(len(article_ids) * rng.random() ** 3)]
        )

    purchases = [
        make_purchase(
            rng.choice(customer_ids[:55]), rng.choice(weeks), sample_skewed_article()
        )
        for _ in range(1300)
    ]
    purchases += [
        make_purchase(hot_customer, rng.choice(weeks[-6:]), rng.choice(article_ids))
        for _ in range(900)
    ]
    purchases += [(make_date(59, 2), customer_ids[1], 9, 2.5, 1)] * 700
    purchases += [
        make_purchase(customer, week, 900 + week)
        for customer in customer_ids[55:58]
        for week in (1, 30, 61)
    ]
    purchases += [
        make_purchase(customer, 61, article)
        for customer in customer_ids[56:62]
        for article in (5, 901, 399, 250)
    ]
    purchases += [
        (make_date(0), customer_ids[2], 1, None, None),
        (make_date(61), customer_ids[2], 1, 1.0, 1),
        (make_date(61, 5), customer_ids[2], 1, 1.0, 1),
    ]
    rng.shuffle(purchases)

    ages = [None, -1, 24.99, 25, 35, 44.5, 45, 55, 90]
    customers = [
        (customer, rng.choice(ages), *rng.choices(EDGE_CASE_TEXTS, k=3))
        for customer in customer_ids[:3] + customer_ids[6:]
    ]
    articles = [
        (article, *rng.choices(EDGE_CASE_TEXTS, k=6))
        for article in article_ids
        if article % 13 != 2
    ]
    prediction_pool = [None, 777_777, 5, 5, *article_ids[:25]]
    served_lists = [
        (
            customer,
            rng.choices(prediction_pool, k=rng.choice([0, 1, 5, 12, 12, 13, 200])),
        )
        for customer in customer_ids[:50]
    ]
    served_lists += [
        (customer_ids[50], None),
        (customer_ids[51], [None]),
        (customer_ids[52], list(range(3, 15))),
        (12345, None),
    ]

    new_purchases = [
        make_purchase(
            rng.choice(customer_ids), rng.randrange(58, 66), sample_skewed_article()
        )
        for _ in range(400)
    ]
    article_upserts = [(row[0], "new code", *row[2:]) for row in articles[:30]]
    article_upserts += [
        (article, *rng.choices(EDGE_CASE_TEXTS, k=6)) for article in range(380, 420)
    ]
    customer_upserts = [
        (customer, 33, "left", None, "") for customer in customer_ids[2:12]
    ]
    raw = to_raw_tables(
        {
            "purchases": new_purchases,
            "customers": customer_upserts + customers[20:],
            "articles": article_upserts + articles[40:90],
        }
    )
    return {
        "purchases": purchases,
        "customers": customers,
        "articles": articles,
        "served_lists": served_lists,
        **_add_malformed_rows(raw),
    }


def _add_malformed_rows(raw: Tables) -> Tables:
    valid_row = raw["raw_purchases"][0]
    purchases = [
        (
            *valid_row[:field_index],
            value,
            *valid_row[field_index + 1 : 5],
            "Odd, one.csv",
        )
        for field_index, values in enumerate(EDGE_CASE_FIELDS.values())
        for value in values
    ]
    purchases += [valid_row] * 200 + [
        (*EDGE_CASE_FIELDS, "headers.csv"),
        (None, None, None, None, None, "blank.csv"),
    ]
    customers = [
        (make_raw_customer_id(1000 + i), age, "x", None, None)
        for i, age in enumerate(EDGE_CASE_FIELDS["price"])
    ]
    customers += [
        (raw_id, "30", None, None, None) for raw_id in EDGE_CASE_FIELDS["customer_id"]
    ]
    customers += [raw["raw_customers"][0]] * 40 + [
        (raw["raw_customers"][1][0], "old", None, None, None)
    ]
    article_records = [
        None,
        "",
        "article_id,product_code,prod_name,product_type_name,department_name,colour_group_name,description",
        '5001,a,b,c,d,e,"unclosed',
        "5002,a,b,c,d,e",
        "5003,a,b,c,d,e,f,g",
        '5004,a,b"b,c,d,e,f',
        '5005,a,"b"b,c,d,e,f',
        "5006,a,b,c,d,e,f\n",
        '"5007","","""",",",\\, ,"\\"',
        "5008,,,,,,",
        "5009,a,b,c,d,e,f",
        "0000005009,a,b,c,d,e,f",
        "5002,a,b,c,d,e,sound although a broken record has its id",
        "2147483648,a,b,c,d,e,f",
        '5010,a,b,c,d,e,"' + 'long "" ' * 5000 + '"',
    ]
    population = [(raw_id, "") for raw_id in EDGE_CASE_FIELDS["customer_id"]]
    population += [
        (make_raw_customer_id(0xFACE).upper(), None),
        raw["raw_submission"][0],
    ]
    return {
        "raw_purchases": raw["raw_purchases"] + purchases,
        "raw_customers": raw["raw_customers"] + customers,
        "raw_articles": raw["raw_articles"]
        + list(enumerate(article_records, start=10_000)),
        "raw_submission": raw["raw_submission"] + population,
    }
