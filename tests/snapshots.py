"""Helpers for generating test snapshots. All data, including malformed records, is synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offermill.schemas import OFFER_FIELDS
from offermill.sources.snapshot import TABLES
from tests.builders import (
    ABSENT,
    NOON,
    make_message,
    name_of,
    make_offer,
    payload,
    make_batch_row,
    uri,
)

CUTOFF = datetime(2026, 2, 27, 23)
ONE_MICROSECOND = timedelta(microseconds=1)


def write_snapshot(folder, **tables):
    """Write all tables as Parquet, leaving omitted ones empty. Requires an active Spark session."""
    for name, ddl in TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def create_duckdb_connection(folder):
    connection = duckdb.connect()
    for name in TABLES:
        connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def generate_edge_case_tables(seed):
    """Generate random low-cardinality tables with frequent ties, duplicates and edge cases."""
    rng = random.Random(seed)
    choice = rng.choice

    def sample_value(common_values, edge_cases):
        return choice(edge_cases) if rng.random() < 0.07 else choice(common_values)

    supplier_ids = [1, 2, 3, 7, 10, 64, 65, 130, 2**63 - 1]
    supplier_names = ["Acme", "acme", "A<b>&Co", " ", "Ｚ", "😀" * 101]
    item_uids = ["a", "A", "a ", "b", "é", "😀", "Ｚ", "1/2"]
    titles = ["Lamp", "lamp 5 W", " x ", "Я" * 120, "😀😀😀", 'Say "hi", \\n\r\n']
    descriptions = [None, "", "plain", " two\nlines, \\", '"', "\t\r", "#"]
    image_contents = [bytes([n]) * (n + 1) for n in range(40)]
    image_names = [name_of(content) for content in image_contents]
    edge_case_names = [
        None,
        "",
        "old/x.png",
        "x.png",
        name_of(image_contents[0], "jpg"),
        "no extension",
    ]

    def generate_image_paths():
        paths = [
            sample_value(image_names[:30], edge_case_names)
            for _ in range(choice([0, 1, 1, 1, 2]))
        ]
        return sample_value([paths], [None, paths * 2])

    def generate_batch_row(line_id):
        return make_batch_row(
            line_id,
            batch_id=choice([-1, 2, 3, 10, 11]),
            supplier_id=sample_value(
                [str(n) for n in [*supplier_ids[1:], *range(200, 230)]],
                ["007", " 7\t", "+3", "-4", "0", "", None, "x", "9" * 19, "7.0"],
            ),
            supplier_name=sample_value(supplier_names, ["", None]),
            item_uid=sample_value(item_uids[:4], [*item_uids, "", None]),
            title=sample_value(titles, ["ab", "😀😀", "", None]),
            price=sample_value(
                ["10.5", "10,50", "1.05e1", " 11 ", ".005"],
                [
                    "0.004",
                    "-1",
                    "NaN",
                    "1e13",
                    "9999999999999.994",
                    "5.",
                    "",
                    " ",
                    None,
                ],
            ),
            category_id=sample_value(["1", "01", "2"], ["-1", "1.5", "", None]),
            delivery_days=sample_value(
                ["0", "3", "2,9"], ["-0.5", "-1", "1e10", "2147483647.9", None]
            ),
            description=choice(descriptions),
            image_paths=generate_image_paths(),
        )

    def generate_csv_line(line_id):
        row = generate_batch_row(line_id)
        buffer = io.StringIO()
        array_literal = "{" + ",".join(filter(None, row["image_paths"] or [])) + "}"
        fields = [
            *(row[name] for name in OFFER_FIELDS),
            sample_value([array_literal], ["", "{a", "a"]),
        ]
        csv.writer(buffer, quoting=choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])).writerow(
            fields
        )
        line = buffer.getvalue().removesuffix("\r\n")
        line = sample_value(
            [line], [None, "", line[:20], line + ",", 'x"' + line, line + "\n"]
        )
        return {"line_id": line_id, "batch_id": row["batch_id"], "csv_text": line}

    def generate_feed_message(offset_no):
        image_formats = [
            sample_value(["png"], ["PNG", "a b"]) for _ in range(choice([0, 1, 3]))
        ]
        image_uris = [
            uri(choice(image_contents), image_format) for image_format in image_formats
        ]
        body = payload(
            supplier_id=sample_value(
                [*supplier_ids[1:], *range(200, 215)], ["007", "0", 0, -1, 7.0, None]
            ),
            supplier_name=sample_value(supplier_names, ["", None, ABSENT]),
            item_uid=sample_value(item_uids, ["", None, 12]),
            title=sample_value(titles, ["ab", None]),
            price=sample_value(
                [10.5, "10,50", 11], [0, 0.005, 1e13, "x", None, [1], True]
            ),
            category_id=sample_value([1, "01", 2], [None, "x", -1]),
            delivery_days=sample_value([0, 3], ["2,9", -0.5, -1, 10**12, "soon"]),
            description=choice(descriptions),
            images_base64=sample_value(
                [image_uris], [ABSENT, None, "", {}, [1], ["YQ"], image_uris * 2]
            ),
        )
        edge_case_payloads = [
            None,
            b"",
            b"[]",
            b"{}",
            body[:-1],
            body + b"x",
            body + b"\n",
            b"\xff",
        ]
        return make_message(
            sample_value([body], edge_case_payloads),
            offset_no,
            batch_id=choice([-1, 2, 3, 10, 11]),
            topic=choice(["offers", "Offers"]),
            partition_no=choice([0, 10, 2]),
            sent_at=NOON
            + timedelta(days=choice([-1.4, 0, 7, 15]), minutes=choice([0, 2, 10, 20]))
            + ONE_MICROSECOND * choice([0, 1]),
        )

    offsets = [*rng.sample(range(-20, 500), 330), 2**22 - 1, 2**22, 2**44, 2**62]
    feed_rows = [generate_feed_message(offset_no) for offset_no in offsets]
    mart_rows = [
        make_offer(
            choice([*supplier_ids, -4, 0, *range(300, 310)]),
            choice(item_uids),
            generate_image_paths(),
            supplier_name=choice(supplier_names),
            title=choice([*titles, ""]),
            price=sample_value(
                ["10.50", "11", "0.52", "220"], ["0", "-3", "9999999999999.99"]
            ),
            delivery_days=sample_value([0, 3], [-1, 2**31 - 1]),
            category_id=sample_value([1, 2], [-1, 3]),
            description=choice(descriptions),
            load_timestamp=sample_value(
                [CUTOFF - ONE_MICROSECOND, datetime(2025, 3, 9, 2, 30)], [CUTOFF, NOON]
            ),
        )
        for _ in range(110)
    ]
    image_files = {
        name: sample_value([body], [b"", b"cut"])
        for name, body in zip(image_names[3:], image_contents[3:])
    }
    image_files |= {
        ".hidden": b"",
        "_draft": b"cut",
        "x.png": b"cut",
        "копия 1.gz": b"z" * 200,
    }
    image_files |= {
        "no extension": image_contents[5],
        "a%2Fb": b"1",
        image_names[4] + "\n": image_contents[4],
    }
    run_chunks = [
        {
            "run_id": choice([1, 2, 3, 4, 5, 6]),
            "chunk_no": choice([1, 2]),
            "logged_at": NOON,
            "batch_suppliers": choice([None, [], [10, 2, None], [2, 2, -1]]),
            "new_suppliers": choice([None, [None], [99], [2, 10]]),
            "items_count": choice([None, 5]),
            "new_images_count": choice([None, None, 1]),
            "next_offsets": choice(
                [
                    None,
                    [None],
                    [("t", 10, 5), ("t", 2, None)],
                    [("t", 2, 9), ("T", 2, 1)],
                ]
            ),
        }
        for _ in range(12)
    ]
    list_values = [
        "'2'",
        "3",
        "''07''",
        "0",
        None,
        "'x'",
        "-4",
        " 10",
        "9" * 19,
        "500",
        "2",
    ]
    return {
        "offer_feed": feed_rows
        + feed_rows[:10]
        + [row | {"batch_id": 12} for row in feed_rows[10:25]],
        "ingest_runs": [
            {"batch_id": n, "started_at": NOON + ONE_MICROSECOND * n}
            for n in (2, 3, 11, 12, 99)
        ],
        "offset_commits": [
            dict(
                topic="offers",
                partition_no=partition,
                next_offset=offset,
                committed_at=NOON + ONE_MICROSECOND * micros,
            )
            for partition, offset, micros in [
                (0, 400, 0),
                (0, 100, 1),
                (2, 50, 0),
                (2, 300, 0),
                (77, 1, 0),
            ]
        ],
        "run_chunks": run_chunks + run_chunks[:3],
        "batch_lines": [generate_csv_line(n) for n in range(300)],
        "batch_rows": [generate_batch_row(n) for n in range(500)],
        "price_mart": mart_rows + mart_rows[:8],
        "mart_partitions": [
            {"partition_name": f"p{n}", "table_name": table, "list_value": value}
            for table, values in (("price_mart", list_values), ("other", ["64"]))
            for n, value in enumerate(values)
        ],
        "image_index": [
            {"image_name": name}
            for name in [*image_names[::2], *edge_case_names[:3], f"a/{image_names[1]}"]
        ],
        "image_store": [
            {
                "image_name": name,
                "content": content,
                "modified_at": datetime(2026, 3, 5, 20)
                - ONE_MICROSECOND * choice([0, 1]),
            }
            for name, content in image_files.items()
        ],
    }
