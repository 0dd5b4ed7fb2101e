"""Parse delivered CSV lines into typed rows, flagging lines that cannot load.

A delivery is a set of files; each file is held as rows of
``file_name, line_no, line`` (see :mod:`shoplens.sources.landing` for reading
real files into that shape). Parsing is a per-row column expression, so it runs
inside whole-stage code generation on every executor and scales with the
number of lines, whatever the number or size of files.

Rules:

* line 1 of a file is its header and is skipped; empty lines (or lines holding
  only CR) are skipped; a final CR is dropped;
* quoted format: fields split on commas; a field wholly enclosed in double
  quotes may hold commas, and a doubled quote inside it is one quote;
* plain format: every comma splits and quotes are ordinary characters;
* an empty (or empty-quoted) field is NULL; nothing is trimmed;
* a line with the wrong number of fields is bad (``field_count``); otherwise
  a field that does not fit its declared type is bad (``bad_value``), and so is
  a line with bytes that are no UTF-8. Reports show these as replacement characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens import schemas

# One CSV field: a wholly quoted field (doubled quotes inside), or a run of
# non-comma characters. Each match starts at the line start or after a comma.
# Quoted text is matched without backtracking, so its length doesn't matter.
FIELD_PATTERN = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'
QUOTED_FIELD = r'^"[^"]*+(?:""[^"]*+)*+"\z'

# Accepted text forms of typed fields, up to the very end: "$" would allow a line break there.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"


def without_cr(line: Column) -> Column:
    """The line without its final CR; an earlier one belongs to the text."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def shown(line: str) -> Column:
    """A line as text that can be stored and read: bytes that are no UTF-8 become replacement characters."""
    return F.make_valid_utf8(line).alias(line)


def with_path_parts(lines: DataFrame) -> DataFrame:
    """Add ``area``, ``day``, ``batch`` and ``kind`` from ``area/DAY/BATCH/kind.csv``."""
    parts = F.split(F.col("file_name"), "/")
    return lines.withColumns({
        "area": F.try_element_at(parts, F.lit(1)),
        "day": F.try_element_at(parts, F.lit(2)).try_cast("date"),
        "batch": F.try_element_at(parts, F.lit(3)),
        "kind": F.regexp_extract(F.element_at(parts, -1), r"^(.*)\.csv$", 1),
    })


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are not blank, with ``text`` (the line without its CR)."""
    text = without_cr(F.col("line"))
    return lines.where((F.col("line_no") > 1) & (text != "")).withColumn("text", text)


def _unquote(token: Column) -> Column:
    inner = token.substr(F.lit(2), F.length(token) - F.lit(2))
    return F.when(token.rlike(QUOTED_FIELD), F.regexp_replace(inner, '""', '"')).otherwise(token)


def split_fields(text: Column, quoted: bool = True) -> Column:
    """The line's fields as ``array<string>``; empty fields are NULL."""
    if quoted:
        tokens = F.regexp_extract_all(text, F.lit(FIELD_PATTERN), 1)
        return F.transform(tokens, lambda t: F.when((t == "") | (t == '""'), F.lit(None)).otherwise(_unquote(t)))
    return F.transform(F.split(text, ",", -1), lambda t: F.when(t == "", F.lit(None)).otherwise(t))


def field_value(text: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """``(value, fits)`` of one text field for a declared type; NULL text fits any type."""
    if isinstance(dtype, T.StringType):
        return text, F.lit(True)
    if isinstance(dtype, T.LongType):
        pattern = INTEGER_TEXT
    elif isinstance(dtype, T.DecimalType):
        pattern = DECIMAL_TEXT
    elif isinstance(dtype, T.DateType):
        pattern = DATE_TEXT
    elif isinstance(dtype, T.TimestampNTZType):
        pattern = TIMESTAMP_TEXT
    else:
        raise TypeError(f"no text form for {dtype}")
    value = F.when(text.rlike(pattern), text.try_cast(dtype))
    return value, text.isNull() | value.isNotNull()


def typed_fields(fields: Column, ddl: str, line: Column) -> tuple[list[Column], Column]:
    """Typed columns of a kind and the bad-line reason (NULL when the line loads), from a line and its fields."""
    struct = schemas.struct_of(ddl)
    n = len(struct.fields)
    values, fits = [], []
    for i, f in enumerate(struct.fields):
        value, ok = field_value(F.try_element_at(fields, F.lit(i + 1)), f.dataType)
        values.append((f.name, value))
        fits.append(ok)
    all_fit = fits[0]
    for ok in fits[1:]:
        all_fit = all_fit & ok
    reason = (F.when(F.size(fields) != n, F.lit(FIELD_COUNT))
              .when(~all_fit | ~F.is_valid_utf8(line), F.lit(BAD_VALUE)))
    typed = [F.when(reason.isNull(), v).alias(name) for name, v in values]
    return typed, reason


def parse_kind(lines: DataFrame, area: str, kind: str, quoted: bool = True) -> DataFrame:
    """Parse every data line of the files of one kind.

    Output: ``file_name, line_no, line, day``, the kind's typed columns (NULL on
    a bad line), ``reason`` and ``bad_line`` (the line without its CR, NULL
    when it parsed).
    """
    ddl = schemas.FILE_KINDS[(area, kind)]
    rows = data_lines(with_path_parts(lines).where((F.col("area") == area) & (F.col("kind") == kind)))
    rows = rows.withColumn("_fields", split_fields(F.col("text"), quoted))
    typed, reason = typed_fields(F.col("_fields"), ddl, F.col("line"))
    return rows.select("file_name", "line_no", shown("line"), "day", *typed, reason.alias("reason"),
                       F.when(reason.isNotNull(), F.make_valid_utf8("text")).alias("bad_line"))


def bad_line_reasons(lines: DataFrame) -> DataFrame:
    """Every bad data line of every known file kind: ``file_name, line_no, line, reason``.

    One pass over the lines: the reason is a CASE over the file kind, so each
    line is checked only against its own kind's columns.
    """
    rows = data_lines(with_path_parts(lines))
    rows = rows.withColumn("_fields", split_fields(F.col("text"), True))
    reason = None
    for (area, kind), ddl in schemas.FILE_KINDS.items():
        _, kind_reason = typed_fields(F.col("_fields"), ddl, F.col("line"))
        cond = (F.col("area") == area) & (F.col("kind") == kind)
        reason = F.when(cond, kind_reason) if reason is None else reason.when(cond, kind_reason)
    return rows.select("file_name", "line_no", shown("line"), reason.alias("reason")).where(F.col("reason").isNotNull())


def positional_fields(lines: DataFrame, area: str, kind: str, width: int) -> DataFrame:
    """Fields by position as text, ``c1..c<width>``: no types, no line rejected.

    Missing positions are NULL and fields after ``width`` are dropped.
    """
    rows = data_lines(with_path_parts(lines).where((F.col("area") == area) & (F.col("kind") == kind)))
    fields = split_fields(F.col("text"), True)
    rows = rows.withColumn("_fields", fields)
    return rows.select("file_name", "line_no",
                       *[F.try_element_at(F.col("_fields"), F.lit(i)).alias(f"c{i}") for i in range(1, width + 1)])


def classify_lines(lines: DataFrame, quoted: bool = True) -> DataFrame:
    """Every line of every delivered file, checked against its own file kind.

    Output: ``file_name, line_no, line, area, day, kind, is_data, _fields,
    reason``. ``is_data`` marks non-blank lines after the header; ``reason`` is
    NULL for a data line that loads (and for header and blank lines).
    """
    parts = with_path_parts(lines)
    text = without_cr(F.col("line"))
    is_data = (F.col("line_no") > 1) & (text != "")
    rows = parts.withColumns({"is_data": is_data, "_fields": split_fields(text, quoted)})
    reason = None
    for (area, kind), ddl in schemas.FILE_KINDS.items():
        _, kind_reason = typed_fields(F.col("_fields"), ddl, F.col("line"))
        cond = (F.col("area") == area) & (F.col("kind") == kind)
        reason = F.when(cond, kind_reason) if reason is None else reason.when(cond, kind_reason)
    return rows.withColumn("reason", F.when(F.col("is_data"), reason)).select(
        "file_name", "line_no", "line", "area", "day", "kind", "is_data", "_fields", "reason")


def typed_rows(classified: DataFrame, area: str, kind: str) -> DataFrame:
    """Typed columns of the data lines of one file kind that load, with ``file_name`` and ``day``."""
    ddl = schemas.FILE_KINDS[(area, kind)]
    typed, _ = typed_fields(F.col("_fields"), ddl, F.col("line"))
    rows = classified.where((F.col("area") == area) & (F.col("kind") == kind)
                            & F.col("is_data") & F.col("reason").isNull())
    return rows.select("file_name", "line_no", "day", *typed)
