"""Parsing delivered CSV lines, against a line-by-line parser written here.

The odd-rows tables hold delivered files with blank lines, CR endings, quoted
fields, repeated headers, too many or too few fields and values that do not
fit their types; a few extra lines are made up below to cover each rule.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.plans import staging
from shoplens.sources import csv_lines
from shoplens.sources.landing import lines_from_folder

from lineparse import split_plain, split_quoted, typed

ORDER_TYPES = [t for _, t in (c.strip().split(None, 1) for c in schemas.FOOD_ORDER_FEED.split(", "))]


def expected_orders(lines, quoted: bool):
    out = {}
    for r in lines:
        parts = r.file_name.split("/")
        if parts[0] != "food" or parts[-1] != "orders.csv" or r.line_no == 1:
            continue
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if text == "":
            continue
        fields = split_quoted(text) if quoted else split_plain(text)
        if len(fields) != 7:
            out[(r.file_name, r.line_no)] = (None,) * 7 + (text,)
            continue
        values = [typed(f, t) for f, t in zip(fields, ORDER_TYPES)]
        if all(ok for _, ok in values):
            out[(r.file_name, r.line_no)] = tuple(v for v, _ in values) + (None,)
        else:
            out[(r.file_name, r.line_no)] = (None,) * 7 + (text,)
    return out


# Made-up delivery lines that exercise each parse rule.
MADE_UP = [
    ("food/2031-02-01/batch-000/orders.csv", 1, "order_id,customer_id,food_id,quantity,order_date,status,total_amount"),
    ("food/2031-02-01/batch-000/orders.csv", 2, '1,2,3,4,2031-01-31 10:00:00,"Delivered",12.5'),
    ("food/2031-02-01/batch-000/orders.csv", 3, '5,6,7,8,2031-01-31 10:00:00,"Late, very",1\r'),
    ("food/2031-02-01/batch-000/orders.csv", 4, ""),
    ("food/2031-02-01/batch-000/orders.csv", 5, "\r"),
    ("food/2031-02-01/batch-000/orders.csv", 6, '9,,7,x,2031-01-31 10:00:00,Pending,1'),
    ("food/2031-02-01/batch-000/orders.csv", 7, '9,1,7,2,31/01/2031 10:00:00,Pending,1'),
    ("food/2031-02-01/batch-000/orders.csv", 8, '9,1,7,2,2031-01-31 10:00:00,"say ""hi""",123456789.99'),
    ("food/2031-02-01/batch-000/orders.csv", 9, '9,1,7,2,2031-01-31 10:00:00,"",'),
    ("food/2031-02-01/batch-000/orders.csv", 10, "order_id,customer_id,food_id,quantity,order_date,status,total_amount"),
    ("food/2031-02-01/batch-000/orders.csv", 11, '9,1,7,2,2031-01-31 10:00:00,ok,1,extra'),
]


@pytest.fixture(scope="module")
def lines(spark, odd):
    stored = spark.read.parquet(f"{odd}/landed_lines.parquet").select("file_name", "line_no", "line")
    return stored.unionByName(spark.createDataFrame(MADE_UP, schemas.LANDED_LINES))


@pytest.mark.parametrize("quoted", [True, False])
def test_order_scan_matches_line_parser(lines, quoted):
    got = {(r.file_name, r.line_no): tuple(r)[2:] for r in staging.scan_orders(lines, quoted).collect()}
    assert got == expected_orders(lines.collect(), quoted)


def test_made_up_lines_parse_as_described(spark):
    df = staging.scan_orders(spark.createDataFrame(MADE_UP, schemas.LANDED_LINES), True)
    rows = {r.line_no: r for r in df.collect()}
    assert sorted(rows) == [2, 3, 6, 7, 8, 9, 10, 11]
    assert rows[2].status == "Delivered" and rows[2].total_amount == Decimal("12.50")
    assert rows[3].status == "Late, very" and rows[3].bad_line is None
    assert rows[6].bad_line is not None and rows[7].bad_line is not None
    assert rows[8].bad_line is not None  # the amount does not fit DECIMAL(10,2)
    assert rows[9].status is None and rows[9].total_amount is None and rows[9].bad_line is None
    assert rows[10].bad_line is not None and rows[11].bad_line is not None
    plain = {r.line_no: r for r in staging.scan_orders(spark.createDataFrame(MADE_UP, schemas.LANDED_LINES),
                                                         False).collect()}
    assert plain[2].status == '"Delivered"'
    assert plain[3].bad_line == '5,6,7,8,2031-01-31 10:00:00,"Late, very",1'


def test_quarantine_reasons(lines):
    got = {(r.file_name, r.line_no): r.reason for r in staging.load_quarantine_lines(lines).collect()}
    kinds = {(a, k): [t for _, t in (c.strip().split(None, 1) for c in ddl.split(", "))]
             for (a, k), ddl in schemas.FILE_KINDS.items()}
    want = {}
    for r in lines.collect():
        parts = r.file_name.split("/")
        kind = (parts[0], parts[-1][:-4])
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if kind not in kinds or r.line_no == 1 or text == "":
            continue
        fields = split_quoted(text)
        if len(fields) != len(kinds[kind]):
            want[(r.file_name, r.line_no)] = "field_count"
        elif not all(typed(f, t)[1] for f, t in zip(fields, kinds[kind])):
            want[(r.file_name, r.line_no)] = "bad_value"
    assert got == want


def test_manifest_sizes_and_positional_fields(spark, lines):
    sizes = {r.file_name: r.size_bytes for r in staging.manifest(lines).collect()}
    want = {}
    for r in lines.collect():
        want[r.file_name] = want.get(r.file_name, 0) + len(r.line.encode("utf-8")) + 1
    assert sizes == want
    pos = staging.positional(lines).where(F.col("file_name").startswith("retail/")).collect()
    for r in pos:
        assert r.file_name.endswith("/sales.csv") and r.line_no > 1
    assert len(pos) > 0


def test_long_quoted_fields_and_inner_returns(spark):
    long, doubled = "x," * 50_000, '""' * 5_000
    lines = ["h", f'1,"{long}","{doubled}",1.5,Mains,1', "1\r,a,b,1.5,Mains,1", "2,a,b,1.5,Mains,1\r", "3,a,b,1.5,Mains,1\r\r",
             "4,a\ufffd,b,1.5,Mains,1"]
    rows = [("food/2031-01-01/b/fooditems.csv", n, line) for n, line in enumerate(lines, 1)]
    found = {r.line_no: r for r in csv_lines.parse_kind(
        spark.createDataFrame(rows, "file_name string, line_no long, line string"), "food", "fooditems").collect()}
    assert (found[2].name, found[2].description, found[2].reason) == (long, '"' * 5_000, None)
    assert (found[4].food_id, found[4].availability) == (2, "1")
    assert found[5].availability == "1\r"
    assert found[3].reason == "bad_value"
    assert (found[6].name, found[6].reason) == ("a\ufffd", None)  # a character like any other


def test_lines_get_their_numbers_where_they_are_read(spark, tmp_path):
    (tmp_path / "retail").mkdir()
    (tmp_path / "retail/sales.csv").write_text("a\nb\nc\n")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = lines_from_folder(spark, str(tmp_path))
        assert sorted((r.line_no, r.line) for r in lines.collect()) == [(1, "a"), (2, "b"), (3, "c")]
        assert "SortMergeJoin" not in lines._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
