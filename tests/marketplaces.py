"""Builders for small marketplace test datasets. All rows, review texts and malformed files are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ordermill.functions.delivery import ORDER_STATUSES
from ordermill.sources.schemas import RAW_SCHEMAS, SCHEMAS
from ordermill.sources.tables import read_table

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

EDGE_CASE_TEXTS = (
    "two\nlines",
    "windows\r\nlines\r\n\r\nand a gap",
    "lone\rreturn",
    'the "large" is tiny',
    '"',
    '""',
    "ends in a backslash\\",
    'backslash \\" quote',
    "commas, more, commas,",
    "  padded  ",
    "\t",
    "\n",
    "null",
    "#not a comment",
    "crème 😊",
)


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write a table's rows to a single Parquet file, filling missing columns with null."""
    schema = SCHEMAS[table]
    assert all(set(row) <= set(schema) for row in rows)
    arrow_schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in schema.items()}
    )
    path.parent.mkdir(exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema), path)


def write(data_dir: Path, **tables: list[dict]) -> str:
    """Write all ten tables as Parquet. Tables that are not provided are written empty."""
    assert set(tables) <= set(SCHEMAS)
    for table in SCHEMAS:
        write_table(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def read_raw_tables(spark, data_dir: str) -> dict:
    """Read the eight raw tables into a dict keyed by name, so that tests can override individual tables."""
    return {name: read_table(spark, data_dir, name) for name in RAW_SCHEMAS}


def to_csv(header, rows, **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([header, *rows])
    return buffer.getvalue()


def write_export(export_dir: Path, tables: dict[str, list[dict]], **dialect) -> str:
    """Write the eight raw tables as the daily CSV export."""
    export_dir.mkdir(exist_ok=True)
    for table, schema in RAW_SCHEMAS.items():
        rows = [[row.get(name) for name in schema] for row in tables.get(table, [])]
        (export_dir / f"{table}.csv").write_text(
            to_csv(list(schema), rows, **dialect), "utf-8", newline=""
        )
    return str(export_dir)


def order(
    order_id,
    bought="2024-03-01 12:00:00",
    delivered=None,
    promised=None,
    status="delivered",
    **more,
) -> dict:
    return {
        "order_id": order_id,
        "customer_id": f"customer of {order_id}",
        "order_status": status,
        "order_purchase_timestamp": bought,
        "order_delivered_customer_date": delivered,
        "order_estimated_delivery_date": promised,
        **more,
    }


def update(update_id: int, day: int, *args, **kwargs) -> dict:
    return {
        "update_id": update_id,
        "exported_at": datetime(2025, 1, day),
        **order(*args, **kwargs),
    }


def item(order_id, price=10.0, product="p1", seller="s1", **more) -> dict:
    row = {
        "order_id": order_id,
        "order_item_id": 1,
        "product_id": product,
        "seller_id": seller,
    }
    return row | {"price": price, "freight_value": 1.0, **more}


def make_payment(
    order_id, value=11.0, payment_type="credit_card", installments=1
) -> dict:
    row = {"order_id": order_id, "payment_sequential": 1, "payment_type": payment_type}
    return row | {"payment_installments": installments, "payment_value": value}


def make_review(order_id, score, review_id=None, **more) -> dict:
    return {
        "review_id": review_id or f"review of {order_id}",
        "order_id": order_id,
        "review_score": score,
        **more,
    }


def customer(order_id, unique_id=None, state="QB", **more) -> dict:
    row = {
        "customer_id": f"customer of {order_id}",
        "customer_unique_id": unique_id or f"person of {order_id}",
    }
    return row | {"customer_state": state, **more}


def make_product(product_id, category="brinquedos", **more) -> dict:
    return {"product_id": product_id, "product_category_name": category, **more}


def make_seller(seller_id, state="QD", **more) -> dict:
    return {"seller_id": seller_id, "seller_state": state, **more}


def make_translation(name, english_name) -> dict:
    return {
        "product_category_name": name,
        "product_category_name_english": english_name,
    }


def make_received_file(file_id: int, target_table, text) -> dict:
    return {
        "file_id": file_id,
        "target_table": target_table,
        "received_at": datetime(2025, 1, 1),
        "csv_text": text,
    }


def make_clean_tables() -> dict[str, list[dict]]:
    """Build raw tables with three orders across two months that pass all declared checks."""
    order_ids = ("a", "b", "c")
    return {
        "raw_orders": [
            order("a", "2024-03-01 12:00:00", "2024-03-05 09:00:00", "2024-03-10"),
            order("b", "2024-03-20 08:00:00", "2024-04-02 09:00:00", "2024-03-30"),
            order("c", "2024-04-02 18:30:00", None, "2024-04-20", status="shipped"),
        ],
        "raw_order_items": [
            item("a", 10.0),
            item("a", 5.5, "p2", "s2"),
            item("b", 20.0),
            item("c", 7.25, "p2"),
        ],
        "raw_order_payments": [make_payment(order_id) for order_id in order_ids],
        "raw_order_reviews": [
            make_review("a", 5, review_comment_message='fine,\r\n"really"'),
            make_review("b", 2),
        ],
        "raw_customers": [
            customer(order_id, customer_zip_code_prefix="01037")
            for order_id in order_ids
        ],
        "raw_sellers": [make_seller("s1"), make_seller("s2")],
        "raw_products": [make_product("p1"), make_product("p2", "livros")],
        "raw_product_category_translation": [
            make_translation("brinquedos", "toys"),
            make_translation("livros", "books"),
        ],
    }


def make_dirty_tables(seed: int, num_orders: int = 150) -> dict[str, list[dict]]:
    """Generate random tables with hot keys, duplicates, ties, orphaned foreign keys and about 10% nulls.

    Timestamps are drawn from a few dates and times, so ties are common, and include a daylight saving transition.
    """
    rng = random.Random(seed)

    def sample(*values):
        return None if rng.random() < 0.1 else rng.choice(values)

    def make_key(prefix: str, count: int):
        return sample(
            f"{prefix}0", *(f"{prefix}{rng.randrange(count + 3)}" for _ in range(2))
        )

    def make_timestamp():
        day = datetime(2023, 10, 1) + timedelta(
            days=rng.choice((0, 1, 7, 30, 31, 90, 91, 120, 336, 340, 366))
        )
        return sample(
            *(
                f"{day:%Y-%m-%d}{time}"
                for time in ("", " 00:00:00", " 00:30:00", " 23:59:59")
            )
        )

    def make_amount():
        return sample(0.0, -0.0, 0.01, 0.02, 1.0, 1.01, -3.35, 19.99, 1234.56)

    def add_duplicates(table: str, rows: list[tuple]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * 2
        rows += [(None,) * len(rows[0])] * 2 if table in RAW_SCHEMAS else []
        rng.shuffle(rows)
        return [dict(zip(SCHEMAS[table], row, strict=True)) for row in rows]

    def make_order_fields() -> tuple:
        status = sample(*["delivered"] * 10, *ORDER_STATUSES, "Delivered", "shipped ")
        return make_key("c", num_orders), status, *(make_timestamp() for _ in range(5))

    def make_review_fields() -> tuple:
        message = sample("parcel never came", "broken box", *EDGE_CASE_TEXTS)
        ids = make_key("r", num_orders), make_key("o", num_orders)
        return (
            *ids,
            sample(0, 1, 1, 2, 4, 5, 6),
            sample("late"),
            message,
            make_timestamp(),
            make_timestamp(),
        )

    def make_payment_fields() -> tuple:
        return (
            make_key("o", num_orders),
            sample(1, 2),
            sample("credit_card", "boleto", "Voucher "),
            sample(0, 1, 2),
            make_amount(),
        )

    def make_address_fields() -> tuple:
        city = sample(
            "São Tomé",
            "sao tome",
            " SÃO\t TOMÉ ",
            "Sa\N{COMBINING TILDE}o Tomé",
            "sao tomme",
            "😊",
            "ｚ",
        )
        return sample("01037", "20000"), city, sample("QB", "QB", "qb", "XD")

    def make_csv_text(target):
        table = target if target == "raw_order_reviews" else "raw_order_payments"
        make_fields = (
            make_review_fields if table == "raw_order_reviews" else make_payment_fields
        )
        columns = list(RAW_SCHEMAS[table])
        header = rng.choice(
            (columns, columns, columns[::-1], columns[1:], [*columns, "channel"])
        )
        dirty_values = (
            "1x",
            " 2",
            "2147483648",
            "-007",
            "+1",
            "1.",
            "1e3",
            "2024-02-30",
            "3\n",
        )
        records = [dict(zip(columns, make_fields())) for _ in range(rng.randrange(8))]
        rows = [
            [
                rng.choice(dirty_values) if rng.random() < 0.1 else row.get(name)
                for name in header
            ]
            for row in records
        ]
        rows = [
            rng.choice((row, row, row, row, row[1:], [*row, "more"], []))
            for row in rows
        ]
        newline = rng.choice(("\n", "\r\n"))
        text = to_csv(
            header,
            rows,
            lineterminator=newline,
            quoting=rng.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL)),
        )
        return sample(
            text,
            text,
            "\N{BYTE ORDER MARK}" + text,
            newline + text,
            text.removesuffix(newline),
            "",
        )

    targets = [
        sample(
            *["raw_order_reviews", "raw_order_payments"] * 3, "raw_sellers", "depots"
        )
        for _ in range(60)
    ]
    categories = ("a", "b", "c", "d", "😊", "ｚ")
    rows = {
        "raw_orders": [(f"o{n}", *make_order_fields()) for n in range(num_orders)],
        "raw_order_items": [
            (
                make_key("o", num_orders),
                sample(1, 2, 3),
                make_key("p", 40),
                make_key("s", 30),
                make_timestamp(),
                make_amount(),
                make_amount(),
            )
            for _ in range(num_orders * 4)
        ],
        "raw_order_payments": [make_payment_fields() for _ in range(num_orders * 2)],
        "raw_order_reviews": [make_review_fields() for _ in range(num_orders * 2)],
        "raw_customers": [
            (f"c{n}", make_key("u", num_orders), *make_address_fields())
            for n in range(num_orders)
        ],
        "raw_sellers": [(f"s{n}", *make_address_fields()) for n in range(30)],
        "raw_products": [
            (
                f"p{n}",
                sample(*categories),
                *(sample(0, 5, 40) for _ in range(3)),
                *(make_amount() for _ in range(4)),
            )
            for n in range(40)
        ],
        "raw_product_category_translation": [
            ("a", "toys"),
            ("b", "toys"),
            ("c", None),
            (None, "x"),
            ("e", "d"),
        ],
        "raw_order_updates": [
            (
                n,
                datetime(2025, 1, rng.randint(1, 4)),
                make_key("o", num_orders + 20),
                *make_order_fields(),
            )
            for n in range(num_orders)
        ],
    }
    files = [
        make_received_file(n, target, make_csv_text(target))
        for n, target in enumerate(targets)
    ]
    return {
        table: add_duplicates(table, table_rows) for table, table_rows in rows.items()
    } | {"export_files": files}
