"""Tests for reading and writing CSV batch files. All malformed records are synthetic."""

import random
from collections import Counter

import pytest

from offermill.jobs.load import load_batch_folder
from offermill.schemas import BATCH_LINES, OFFER_FIELDS
from offermill.sources.batch_files import (
    parse_batch_lines,
    read_batch_csv,
    write_batch_csv,
)
from offermill.sources.warehouse import LOAD_ERRORS, MART, PICTURE_INDEX, STAGE
from offermill.sources.record_framing import read_numbered_lines
from offermill.sources.snapshot import Snapshot
from tests.brute_force import read_csv_records, recover_csv_records
from tests.builders import bag, make_batch_rows_df, collect_sorted, make_batch_row

CSV_FIELD_TOKENS = [*"a,\"\n\r\\ \t#\0\ufeff\uffffя😀'", "\r\n"]


def generate_edge_case_records(n):
    rng = random.Random(1)
    return [
        tuple(
            "".join(rng.choices(CSV_FIELD_TOKENS, k=rng.randint(0, 4)))
            for _ in OFFER_FIELDS
        )
        for _ in range(n)
    ]


def count_expected_records(records):
    return Counter(tuple(field or None for field in record) for record in records)


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    records = [*generate_edge_case_records(1500), ('"x", ' * 50_000,) * 8]
    rows = [
        make_batch_row(n, batch_id=n % 20, **dict(zip(OFFER_FIELDS, record)))
        for n, record in enumerate(records)
    ]
    write_batch_csv(make_batch_rows_df(spark, rows), str(tmp_path))
    assert bag(
        read_batch_csv(spark, str(tmp_path)), *OFFER_FIELDS
    ) == count_expected_records(records)


def test_written_files_are_standard_csv(spark, tmp_path):
    records = generate_edge_case_records(300)
    rows = [
        make_batch_row(image_paths=["a", None, "b"], **dict(zip(OFFER_FIELDS, r)))
        for r in records
    ]
    write_batch_csv(make_batch_rows_df(spark, rows), str(tmp_path))
    assert Counter(read_csv_records(tmp_path / "batch_id=1")) == Counter(
        (*r, "{a,b}") for r in records
    )


def test_parses_quoted_fields_losslessly(spark):
    records = [*generate_edge_case_records(1500), ('"x", ' * 50_000,) * 8]
    csv_lines = [
        ",".join('"' + field.replace('"', '""') + '"' for field in r) + ",{}"
        for r in records
    ]
    lines_df = spark.createDataFrame(
        [(n, 1, text) for n, text in enumerate(csv_lines)], BATCH_LINES
    )
    assert bag(parse_batch_lines(lines_df), *OFFER_FIELDS) == count_expected_records(
        records
    )


def test_flags_malformed_records(spark):
    offer_csv = "1,a,b,c,2,3,4,d"
    valid_cases = {
        f"{offer_csv},{{}}": (),
        f'{offer_csv},"{{x,y}}"': ("x", "y"),
        f"#{offer_csv},{{x}}": ("x",),
        f"{offer_csv},": None,
        f'{offer_csv},""': None,
        ",,,,,,,,": None,
    }
    malformed = [
        None,
        "",
        offer_csv,
        f"{offer_csv},{{x,y}}",
        f"{offer_csv},{{x",
        f"{offer_csv},{{",
        f"{offer_csv},x",
    ]
    malformed += [
        f'x"{offer_csv},{{}}',
        f'"1"{offer_csv},{{}}',
        f"{offer_csv},{{}}\n",
        f"{offer_csv}\r,{{}}",
    ]
    lines_df = spark.createDataFrame(
        [(0, 1, text) for text in [*valid_cases, *malformed]], BATCH_LINES
    )
    assert set(
        bag(parse_batch_lines(lines_df), "csv_text", "status", "image_paths")
    ) == {
        *[(text, "ok", image_paths) for text, image_paths in valid_cases.items()],
        *[(text, "malformed", None) for text in malformed],
    }


def test_loading_external_files_logs_and_skips_malformed_records(warehouse, tmp_path):
    folder = tmp_path / "batch_id=5"
    folder.mkdir()
    first_csv = b"1,A,x,Old lamp,5,2,3,,{old}\n9,too short\n2,B,y,Bulb,1,2,3,,{p\n"
    second_csv = (
        b'1,A,x,New lamp,5.0,2,3,"two\nlines","{p,q}"\r\n3,C,z,ab,1,2,3,,{}\r\n'
    )
    (folder / "a.csv").write_bytes(first_csv)
    (folder / "b.csv").write_bytes(second_csv)
    load_batch_folder(warehouse, str(tmp_path))
    assert collect_sorted(
        warehouse.read(MART), "supplier_id", "title", "description", "image_paths"
    ) == [(1, "New lamp", "two\nlines", ("p", "q"))]
    assert collect_sorted(
        warehouse.read(LOAD_ERRORS), "batch_id", "csv_text", "file_name", "line_id"
    ) == [
        (5, "2,B,y,Bulb,1,2,3,,{p", "a.csv", 3),
        (5, "9,too short", "a.csv", 2),
    ]
    assert collect_sorted(warehouse.partition_values(MART)) == [(1,), (3,)]
    assert collect_sorted(warehouse.read(PICTURE_INDEX)) == [("p",), ("q",)]
    assert warehouse.read(STAGE).isEmpty()


def write_batch_file(folder, content, batch_id=1):
    (folder / f"batch_id={batch_id}").mkdir()
    (folder / f"batch_id={batch_id}" / "list.csv").write_bytes(content.encode())


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_isolates_malformed_lines_regardless_of_file_splits(
    spark, tmp_path, configure, line_end
):
    configure({"spark.sql.files.maxPartitionBytes": "4000"})
    templates = [
        "1,a,b,c,2,3,4,d,{}",
        '1,a,b,c,2,3,4,"two|lines",{}',
        '1,a,b,"c|""c"",|",2,3,4,"d||d","{x,|y}"',
        '1,a,b,"cut off',
        '1,a,b,La"mp,2,3,4,d,{}',
        '1,a,b,c,2,3,4,"d|d",{open',
        # Ambiguous boundaries: each line could end the previous record or start the next one.
        ',,,,",,,,|,,,,",,,,|,,,,",,,,',
        "",
    ]
    records = [*random.Random(1).choices(templates, k=600), "," * 21_000, templates[3]]
    content = "".join(f"{record}|" for record in records).replace("|", line_end)
    write_batch_file(tmp_path, content)
    assert (
        read_numbered_lines(spark, str(tmp_path), line_end).rdd.getNumPartitions() > 5
    )
    actual_df = read_batch_csv(spark, str(tmp_path), line_end)
    expected = list(recover_csv_records(content, line_end))
    assert (
        collect_sorted(actual_df, "line_no", "n_lines", "status", "csv_text")
        == expected
    )


def test_file_reader_recovers_all_individually_valid_records(
    spark, snapshots, tmp_path
):
    lines_df = Snapshot(spark, snapshots["medium"]).table("batch_lines").dropna()
    write_batch_file(
        tmp_path,
        "".join(
            f"{text}\r\n" for _, text in collect_sorted(lines_df, "line_id", "csv_text")
        ),
    )
    actual_df = read_batch_csv(spark, str(tmp_path))
    expected_df = parse_batch_lines(lines_df)
    columns = (*OFFER_FIELDS, "image_paths")
    is_valid = "status = 'ok'"
    assert bag(actual_df.filter(is_valid), *columns) == bag(
        expected_df.filter(is_valid), *columns
    )


def test_batch_write_is_idempotent(spark, tmp_path):
    for batch_ids in ([1, 1], [1, 1, 2]):
        rows_df = make_batch_rows_df(
            spark, [make_batch_row(batch_id=batch_id) for batch_id in batch_ids]
        )
        write_batch_csv(rows_df, str(tmp_path))
    assert collect_sorted(read_batch_csv(spark, str(tmp_path)), "batch_id") == [
        (1,),
        (1,),
        (2,),
    ]
