"""CSV export files delivered as a table of raw lines.

Each row of `collision_export_lines` is one line of one export file.  Line 1
of a file is its header; the other non-empty lines are records with the 29
collision fields, bound by position.  Splitting uses Spark's own CSV parser
(`from_csv`, JVM-side, one pass, no Python): fields split at commas outside
double quotes, enclosing quotes are removed and a doubled quote inside a quoted
field is one quote; nothing is trimmed and an empty field is null.  Missing
fields are null and extra fields are ignored.

Typing is done afterwards with strict built-in rules (see
`crashwise.functions`), so that a bad field becomes null while its record is
kept: dates are month/day/four-digit year, times H:mm on a 24-hour clock,
counts base-10 integers and coordinates decimal numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashwise import schema as S
from crashwise.functions import (
    parse_date_text, parse_float_text, parse_int_text, parse_time_text,
    valid_date_text, valid_float_text, valid_int_text, valid_time_text)

# Options of Spark's CSV parser for one export line.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
FIELDS = "f"
LINE_META = ["line_id", "file_name", "line_no", "exported_at"]
# Byte-order mark some export files start with.
BOM = "\ufeff"


def is_header(line_no: Column | str = "line_no") -> Column:
    c = F.col(line_no) if isinstance(line_no, str) else line_no
    return c == 1


def is_data_line() -> Column:
    """Every line but the header (line 1) and empty lines."""
    return (F.col("line_no") != 1) & (F.col("line") != "")


def data_lines(lines: DataFrame) -> DataFrame:
    return lines.where(is_data_line())


def split_fields(lines: DataFrame, text_schema: T.StructType = S.COLLISION_TEXT_SCHEMA,
                 keep: list[str] | None = None) -> DataFrame:
    """Split each line into a struct `f` of text fields bound by position.

    The parse sits in a one-element `inline` (a Generate node).  Filters on
    parsed fields cannot be pushed below a Generate, so each line is parsed
    once; a plain projection would let predicate pushdown copy the parser
    into every field a filter reads.
    """
    keep = keep if keep is not None else [c for c in LINE_META if c in lines.columns]
    parsed = F.from_csv(F.col("line"), text_schema.simpleString(), CSV_OPTIONS)
    return lines.select(*keep, F.inline(F.array(F.struct(parsed.alias(FIELDS)))))


def field(name: str) -> Column:
    return F.col(f"{FIELDS}.{name}")


def typed_field(name: str, data_type: T.DataType) -> Column:
    """One text field converted to its declared type; a bad value gives null."""
    text = field(name)
    if isinstance(data_type, T.DateType):
        return parse_date_text(text)
    if isinstance(data_type, T.TimestampNTZType):
        return parse_time_text(text)
    if isinstance(data_type, T.IntegerType):
        return parse_int_text(text)
    if isinstance(data_type, T.FloatType):
        return parse_float_text(text)
    return text


def typed_records(fields: DataFrame, schema: T.StructType = S.COLLISION_SCHEMA,
                  keep: list[str] | None = None) -> DataFrame:
    """Apply the declared schema, by position, to split text fields."""
    keep = keep if keep is not None else [c for c in fields.columns if c != FIELDS]
    return fields.select(*keep, *[typed_field(f.name, f.dataType).alias(f.name) for f in schema.fields])


def scan_typed(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every data line as a typed 29-column collision record, none dropped."""
    keep = keep if keep is not None else ["line_id"]
    return typed_records(split_fields(data_lines(lines), keep=keep), keep=keep)


def field_count(line: Column | str = "line") -> Column:
    """Number of fields of a CSV line, counting commas outside quoted sections."""
    c = F.col(line) if isinstance(line, str) else line
    unquoted = F.regexp_replace(c, '"[^"]*"', "")
    return F.size(F.split(unquoted, ",", -1))


def _number_ok(name: str) -> Column:
    text = field(name)
    valid = valid_float_text(text) if name in S.FLOAT_COLUMNS else valid_int_text(text)
    return text.isNull() | valid


def bad_line_reason(line: Column | str = "line") -> Column:
    """First failed check of a data line, or null when the line loads cleanly.

    Needs the split struct `f` beside the raw line.  Checks, in order:
    field count, date, numeric fields, time.
    """
    numbers_ok = F.lit(True)
    for name in S.INT_COLUMNS + S.FLOAT_COLUMNS:
        numbers_ok = numbers_ok & _number_ok(name)
    date_text, time_text = field(S.DATE), field(S.TIME)
    return (F.when(field_count(line) != len(S.REPORT_COLUMNS), F.lit("field_count"))
            .when(date_text.isNull() | ~valid_date_text(date_text)
                  | parse_date_text(date_text).isNull(), F.lit("bad_date"))
            .when(~numbers_ok, F.lit("bad_number"))
            .when(time_text.isNotNull() & ~valid_time_text(time_text), F.lit("bad_time")))


def header_text(line: Column | str = "line") -> Column:
    """A header line without one leading byte-order mark."""
    c = F.col(line) if isinstance(line, str) else line
    return F.when(c.startswith(BOM), F.substring(c, 2, 1 << 30)).otherwise(c)


WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def _whole(text: Column, kind: str) -> Column:
    return text.rlike(WHOLE_NUMBER) & text.try_cast(kind).isNotNull()


def infer_field_types(fields: DataFrame, names: list[str]) -> dict[str, str]:
    """Infer a type for each text field from all its values, in one aggregate pass.

    A field is int when every non-null value is a base-10 integer that fits,
    bigint or decimal(38,0) when longer whole numbers occur (string beyond 38
    digits), so that long keys keep every digit; double when every value is a decimal number, date when every value is a
    month/day/year date, and string otherwise (also when it has no values).
    Only the small per-field verdict reaches the driver.
    """
    aggs = []
    for n in names:
        t = field(n)
        aggs += [
            F.count(t).alias(f"{n}__n"),
            F.count_if(parse_int_text(t).isNotNull()).alias(f"{n}__int"),
            F.count_if(_whole(t, "bigint")).alias(f"{n}__long"),
            F.count_if(_whole(t, "decimal(38,0)")).alias(f"{n}__decimal"),
            F.count_if(t.rlike(WHOLE_NUMBER)).alias(f"{n}__whole"),
            F.count_if(valid_float_text(t)).alias(f"{n}__num"),
            F.count_if(parse_date_text(t).isNotNull()).alias(f"{n}__date"),
        ]
    row = fields.agg(*aggs).first()
    types = {}
    for n in names:
        total = row[f"{n}__n"]
        if total == 0:
            types[n] = "string"
        elif row[f"{n}__int"] == total:
            types[n] = "int"
        elif row[f"{n}__whole"] == total:
            types[n] = next((t for t, c in (("bigint", "long"), ("decimal(38,0)", "decimal")) if row[f"{n}__{c}"] == total),
                            "string")
        elif row[f"{n}__num"] == total:
            types[n] = "double"
        elif row[f"{n}__date"] == total:
            types[n] = "date"
        else:
            types[n] = "string"
    return types


def scan_inferred(lines: DataFrame) -> DataFrame:
    """Every data line with column types inferred from the values, not declared."""
    fields = split_fields(data_lines(lines), keep=["line_id"])
    types = infer_field_types(fields, S.REPORT_COLUMNS)
    converters = {"int": parse_int_text,
                  "bigint": lambda c: c.try_cast("bigint"),
                  "decimal(38,0)": lambda c: c.try_cast("decimal(38,0)"),
                  "double": lambda c: F.when(valid_float_text(c), c.try_cast("double")),
                  "date": parse_date_text, "string": lambda c: c}
    return fields.select("line_id", *[converters[types[n]](field(n)).alias(n) for n in S.REPORT_COLUMNS])
