"""Loads, dimension upserts, verification, stored totals and streams.

Expected results come from reading the delivered lines one by one in Python
(files with a bad line load nothing) and from batch recomputation.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest

from shoplens import schemas
from shoplens.sources.tables import landed_lines

from lineparse import ddl_types, parse_file_line

FILE_KIND = {"customer": "customers", "product": "products", "branch": "branches"}
KINDS = {k: ddl_types(ddl) for k, ddl in schemas.FILE_KINDS.items()}


def expected_loaded(lines):
    """(kind -> Counter of rows) of accepted files, retail rows with the day appended."""
    by_file, bad = {}, set()
    for r in lines:
        parsed = parse_file_line(r.file_name, r.line_no, r.line, KINDS)
        if parsed is None:
            continue
        kind, values, _ = parsed
        if values is None:
            bad.add(r.file_name)
        by_file.setdefault(r.file_name, (kind, []))[1].append(values)
    out = {}
    for name, (kind, rows) in by_file.items():
        if name in bad:
            continue
        day = name.split("/")[1]
        for values in rows:
            row = values + ((day,) if kind[0] == "retail" else ())
            out.setdefault(kind, Counter())[row] += 1
    return out, bad


def _rows(df, cols):
    return Counter(tuple(str(v) if k == "feed_date" else v for k, v in zip(cols, r)) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def odd_lines(spark, odd):
    return landed_lines(spark, odd)


@pytest.fixture(scope="module")
def expected(odd_lines):
    return expected_loaded(odd_lines.collect())


def schemas_name(kind):
    return {"customer": "shop_customer_feed", "product": "shop_product_feed", "branch": "shop_branch_feed"}[kind]


def _write_files(lines, landing):
    for r in sorted(lines, key=lambda r: (r.file_name, r.line_no)):
        path = os.path.join(landing, r.file_name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "ab") as out:
            out.write(r.line.encode("utf-8") + b"\n")


def totals(df):
    return sorted(map(tuple, df.collect()), key=repr)


SALES_HEADER = "sale_id,customer_id,product_id,branch_id,quantity,sale_date,total_amount"


def sales_lines(spark, files, batch="batch-000"):
    """Made-up sales files: day -> data lines."""
    rows = [(f"retail/{day}/{batch}/sales.csv", n, line)
            for day, lines in files.items() for n, line in enumerate([SALES_HEADER, *lines], 1)]
    return spark.createDataFrame(rows, schemas.LANDED_LINES)


def test_large_files_are_read_in_splits_with_their_line_numbers(spark, tmp_path):
    from shoplens.sources.landing import lines_from_folder

    texts = {"retail/2031-01-01/b 1+x/sales.csv": "".join(f"line {i}{'é' * (i % 50)}\r\n" for i in range(1, 4001)) + "end",
             "retail/2031-01-01/b2/sales.csv": "\n\na\n", "food/2031-01-01/b/orders.csv": ""}
    for name, text in texts.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        lines = lines_from_folder(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path), recursiveFileLookup=True).rdd.getNumPartitions() > 8
        found = sorted(map(tuple, lines.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == sorted((name, i, line) for name, text in texts.items()
                           for i, line in enumerate(text.removesuffix("\n").split("\n"), 1) if text)
