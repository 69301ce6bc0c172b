"""Column expressions, all Spark built-ins so they stay inside whole-stage codegen.

Week keys pair the calendar year of a date with its ISO-8601 week number, as
the published weekly reports do: 2012-12-31 is (2012, 1) and 2017-01-01 is
(2017, 52), so one real week can split across two keys.  `iso_week_year` gives
the week-numbering year for reports that must not split weeks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/four-digit year with one- or two-digit month and day.
DATE_TEXT_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
DATE_FORMAT = "M/d/yyyy"
# Hour 0-23 in one or two digits, a colon, and a two-digit minute 0-59.
TIME_TEXT_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]$"
# Optionally signed base-10 integer.
INT_TEXT_PATTERN = r"^[+-]?[0-9]+$"
# Optionally signed decimal number with an optional exponent.
FLOAT_TEXT_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Unicode white space, no-break spaces included.
WHITE_SPACE_CLASS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_lethal(killed: Column | str) -> Column:
    """True when the killed count is above zero; null counts are not lethal."""
    return _col(killed) > 0


def calendar_year(date: Column | str) -> Column:
    """Calendar year of a date as four-digit text."""
    return F.date_format(_col(date), "yyyy")


def iso_week(date: Column | str) -> Column:
    """ISO-8601 week number, 1 to 53."""
    return F.weekofyear(_col(date))


def iso_week_year(date: Column | str) -> Column:
    """ISO-8601 week-numbering year as four-digit text."""
    return F.lpad(F.extract(F.lit("YEAROFWEEK"), _col(date)).cast("string"), 4, "0")


def lethal_share(lethal: Column | str, accidents: Column | str) -> Column:
    """Share of accidents that were lethal, from 0 to 1; groups always hold an accident."""
    return _col(lethal) / _col(accidents)


def death_percentage(injured: Column | str, killed: Column | str) -> Column:
    """Deaths as a percentage of casualties.

    The divisor injured + killed becomes 1 when it is zero or null, so a null
    injured sum yields killed * 100, and a null killed sum yields null.
    """
    total = _col(injured) + _col(killed)
    return _col(killed) / F.when(total != 0, total).otherwise(F.lit(1)) * 100


def lethal_percentage(lethal: Column | str, accidents: Column | str) -> Column:
    """The published lethal percentage, L / (N + L) * 100, at most 50.

    Lethal accidents are already part of N, so the divisor counts them twice;
    the published factor report is computed this way and is kept for parity.
    """
    total = _col(accidents) + _col(lethal)
    return _col(lethal) / F.when(total != 0, total).otherwise(F.lit(1)) * 100


def plain_lethal_percentage(lethal: Column | str, accidents: Column | str) -> Column:
    """Lethal accidents as a percentage of accidents, L / N * 100."""
    return _col(lethal) / _col(accidents) * 100


def grid_cell(degrees: Column | str, cells_per_degree: int) -> Column:
    """The number of a coordinate's grid cell; coordinates too far off for an int fall into the first or last cell."""
    cell = F.floor(_col(degrees).cast("double") * cells_per_degree)
    low, high = F.lit(-2 ** 31), F.lit(2 ** 31 - 1)
    return F.when(cell > high, high).when(cell < low, low).otherwise(cell).cast("int")


def valid_date_text(text: Column | str) -> Column:
    return _col(text).rlike(DATE_TEXT_PATTERN)


def parse_date_text(text: Column | str) -> Column:
    """Month/day/four-digit-year text to a date; impossible dates and other forms give null."""
    t = _col(text)
    return F.when(valid_date_text(t), F.try_to_date(t, DATE_FORMAT))


def valid_time_text(text: Column | str) -> Column:
    return _col(text).rlike(TIME_TEXT_PATTERN)


def hour_of_time_text(text: Column | str) -> Column:
    """Hour of an H:mm or HH:mm time text, null when the text is not a valid time."""
    t = _col(text)
    return F.when(valid_time_text(t), F.split(t, ":").getItem(0).cast("int"))


def parse_time_text(text: Column | str) -> Column:
    """H:mm or HH:mm on a 24-hour clock to that time on 1970-01-01, without time zone."""
    t = _col(text)
    parts = F.split(t, ":")
    return F.when(
        valid_time_text(t),
        F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1),
                             parts.getItem(0).cast("int"), parts.getItem(1).cast("int"),
                             F.lit(0)),
    )


def valid_int_text(text: Column | str) -> Column:
    return _col(text).rlike(INT_TEXT_PATTERN)


def parse_int_text(text: Column | str) -> Column:
    """Base-10 integer text to int; anything else, or an overflow, gives null."""
    t = _col(text)
    return F.when(valid_int_text(t), t.try_cast("int"))


def valid_float_text(text: Column | str) -> Column:
    return _col(text).rlike(FLOAT_TEXT_PATTERN)


def parse_float_text(text: Column | str) -> Column:
    """Decimal number text to float; anything else gives null."""
    t = _col(text)
    return F.when(valid_float_text(t), t.try_cast("float"))


def strip_white_space(text: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, no-break spaces included."""
    return F.regexp_replace(_col(text), f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def fold_text(text: Column | str) -> Column:
    """Normal form of a label: trimmed of Unicode white space, inner runs made one space, lower case."""
    inner = F.regexp_replace(strip_white_space(text), f"{WHITE_SPACE_CLASS}+", " ")
    return F.lower(inner)


def strip_trailing_spaces(text: Column | str) -> Column:
    """Remove trailing space characters, as padded street names carry."""
    return F.rtrim(_col(text))
