"""Column expressions that check and type single vendor cells.

Everything here is a built-in Spark expression, so parsing stays inside
whole-stage code generation; no Python runs per row.  The same predicates back
both the failing parse (:mod:`pricelake.operators.parse`) and the line report
that explains a failed load (:func:`pricelake.operators.parse.invalid_lines`),
so the two can never disagree about what a well-formed cell is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Well-formed cells.  Date: eight digits, yyyyMMdd.  Tick time: HHmmss.
# Candle time: HH:mm, HH:mm:ss or HH:mm:ss followed by one to nine fraction
# digits.  Number: optional blanks around a decimal with optional sign, point
# and exponent, or NaN / Infinity with optional sign.
DATE_PATTERN = r"^[0-9]{8}$"
TICK_TIME_PATTERN = r"^([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]$"
CANDLE_TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?$"
NUMBER_PATTERN = r"^[ \t]*[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$"

# A comma and the cell behind it, in double quotes or plain.
CELL = r',("[^"]*(?:""[^"]*)*"(?=,|$)|[^,]*)'


def _matches(cell: Column, pattern: str) -> Column:
    """True when the cell matches; a null cell is never well formed."""
    return F.coalesce(cell.rlike(pattern), F.lit(False))


def _int(cell: Column, pos: int, length: int) -> Column:
    # try_cast: a garbage cell yields null (judged bad), never an ANSI cast error.
    return F.substring(cell, pos, length).try_cast("int")


def _calendar_day(date: Column) -> Column:
    """Midnight of a yyyyMMdd cell, or null when it names no real day."""
    return F.try_make_timestamp_ntz(
        years=_int(date, 1, 4), months=_int(date, 5, 2), days=_int(date, 7, 2),
        hours=F.lit(0), mins=F.lit(0), secs=F.lit(0),
    )


def date_ok(date: Column) -> Column:
    return _matches(date, DATE_PATTERN) & _calendar_day(date).isNotNull()


def tick_time_ok(time: Column) -> Column:
    return _matches(time, TICK_TIME_PATTERN)


def candle_time_ok(time: Column) -> Column:
    return _matches(time, CANDLE_TIME_PATTERN)


def number_ok(cell: Column) -> Column:
    return _matches(cell, NUMBER_PATTERN)


def tick_datetime(date: Column, time: Column) -> Column:
    """Zone-less timestamp of a checked yyyyMMdd date and HHmmss time."""
    return F.try_make_timestamp_ntz(
        years=_int(date, 1, 4), months=_int(date, 5, 2), days=_int(date, 7, 2),
        hours=_int(time, 1, 2), mins=_int(time, 3, 2),
        secs=F.substring(time, 5, 2).try_cast("decimal(8,6)"),
    )


def candle_datetime(date: Column, time: Column) -> Column:
    """Zone-less timestamp of a checked date and HH:mm[:ss[.fraction]] time.

    Missing seconds mean zero; fraction digits beyond microseconds are cut off,
    as Spark's own timestamp parser does.
    """
    seconds = F.when(F.length(time) > 5, F.substring(time, 7, 9)).otherwise(F.lit("0"))
    return F.try_make_timestamp_ntz(
        years=_int(date, 1, 4), months=_int(date, 5, 2), days=_int(date, 7, 2),
        hours=_int(time, 1, 2), mins=_int(time, 4, 2),
        secs=seconds.try_cast("decimal(8,6)"),
    )


def fail(message: str, cell: Column) -> Column:
    """An expression that stops the job, quoting the offending cell."""
    return F.raise_error(
        F.concat(F.lit(message + ": '"), F.coalesce(cell, F.lit("<empty>")), F.lit("'"))
    )


def checked_number(cell: Column, header: str) -> Column:
    """The cell as a double, or a job failure when it is not a number."""
    return F.when(number_ok(cell), cell.cast("double")).otherwise(
        fail(f"malformed {header} cell", cell)
    )


def csv_cells(line: Column) -> Column:
    """The cells of a CSV line as an array; an empty cell is null."""

    def unquoted(cell: Column) -> Column:
        inner = F.replace(cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(cell.rlike('^".*"$'), inner).otherwise(cell), F.lit(""))

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CELL), F.lit(1)), unquoted)
