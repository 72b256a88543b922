"""Column expressions shared by the models and queries.

Every function returns a :class:`pyspark.sql.Column` built from Spark's
own functions, so the work stays inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Exact decimal type used for money and distance in the models.
MONEY = T.DecimalType(38, 9)

#: Payment type codes of trip records and their labels, in code order.
PAYMENT_TYPE_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
#: Label for any code outside PAYMENT_TYPE_LABELS.
PAYMENT_TYPE_OTHER = "EMPTY"

#: Text layout of trip times in raw files and keys.
TIME_TEXT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a Python datetime or text.

    A Python datetime given to ``lit`` becomes a zoned timestamp and would
    be shifted by the session time zone; going through text keeps the
    wall-clock value.
    """
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def to_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def month_of(ts: Column | str) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def to_ts(c: Column | str, source_type: T.DataType | None = None) -> Column:
    """Timestamp without zone from text ``YYYY-MM-DD HH:MM:SS`` or a timestamp.

    Text that does not parse gives NULL instead of failing the job.
    """
    c = _col(c)
    if isinstance(source_type, (T.TimestampNTZType, T.TimestampType)):
        return c.cast("timestamp_ntz")
    return c.try_cast("timestamp_ntz")


def parse_timestamps(df: DataFrame, columns) -> DataFrame:
    """Parse the named time columns that the DataFrame actually has (others are skipped).

    Lets one loader handle files whose pickup and dropoff columns carry a
    ``tpep_`` or ``lpep_`` prefix, whichever is present.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: to_ts(c, types[c]) for c in columns if c in types})


def whole_number(c: Column | str, source_type: T.DataType | None = None) -> Column:
    """A code as BIGINT: NULL when the value is NULL or not a whole number.

    Integer codes that arrive as floats (``2.0``) or text (``'2'``) become
    ``2``; ``2.5``, ``NaN`` and text that is no number become NULL.
    """
    c = _col(c)
    if isinstance(source_type, T.IntegralType):
        return c.cast("bigint")
    as_double = c if isinstance(source_type, (T.DoubleType, T.FloatType)) else c.try_cast("double")
    return F.when((as_double % 1) == 0, as_double.try_cast("bigint"))


def to_money(c: Column | str) -> Column:
    """Exact decimal(38,9) of a number; values out of range give NULL."""
    return _col(c).try_cast(MONEY)


def default_to(c: Column | str, value) -> Column:
    """Replace NULL by a constant."""
    return F.coalesce(_col(c), F.lit(value))


def payment_label(code: Column | str) -> Column:
    """Readable label of a payment type code; other codes give ``EMPTY``."""
    code = _col(code)
    expr = None
    for key, label in PAYMENT_TYPE_LABELS.items():
        expr = (F.when(code == key, F.lit(label)) if expr is None
                else expr.when(code == key, F.lit(label)))
    return expr.otherwise(F.lit(PAYMENT_TYPE_OTHER))


def time_text(ts: Column | str) -> Column:
    """A zone-less timestamp as ``YYYY-MM-DD HH:MM:SS`` text.

    Built from the date and time parts, so the session time zone plays no
    part (formatting would first convert to the session zone, which moves
    wall-clock times inside a daylight-saving gap).
    """
    t = _col(ts)
    # Formatting is slow, so it is left to years that need it. A cast of a zone-less time ignores the session zone.
    return (F.when(F.year(t).between(1000, 9999), F.substring(t.cast("timestamp_ntz").cast("string"), 1, 19))
            .when(t.isNotNull(), F.format_string(
                "%04d-%02d-%02d %02d:%02d:%02d", F.year(t), F.month(t), F.dayofmonth(t),
                F.hour(t), F.minute(t), F.second(t))))


def surrogate_key(*parts: Column | str, sep: str = "-") -> Column:
    """Lower-case hex MD5 of the parts joined by ``sep``; NULL if a part is NULL."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(_col(p).cast("string"))
    return F.md5(F.concat(*pieces))


def zone_label(borough: Column | str, zone: Column | str, sep: str,
               missing_as_empty: bool = False) -> Column:
    """``borough + sep + zone``.

    With ``missing_as_empty`` a missing part counts as empty text, so the
    label is never NULL (an unmatched outer-join row gives ``sep`` alone);
    otherwise a missing part makes the label NULL.
    """
    b, z = _col(borough), _col(zone)
    if missing_as_empty:
        return F.concat(F.coalesce(b, F.lit("")), F.lit(sep), F.coalesce(z, F.lit("")))
    return F.concat(b, F.lit(sep), z)


def replace_text(c: Column | str, old: str, new: str) -> Column:
    """Replace every occurrence of the exact, case-sensitive text ``old``."""
    return F.replace(_col(c), F.lit(old), F.lit(new))


def assemble_ts(date_text: Column | str, time_text_col: Column | str) -> Column:
    """Timestamp from separate ``YYYY-MM-DD`` and ``HH:MM:SS`` text; NULL if either is."""
    return F.concat(_col(date_text), F.lit(" "), _col(time_text_col)).try_cast("timestamp_ntz")


def epoch_ts(seconds: Column | str) -> Column:
    """UTC wall-clock timestamp of whole Unix seconds (no session time zone involved)."""
    n = _col(seconds).cast("bigint")
    days = F.floor(n / 86400)
    rest = n - days * 86400
    day = F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                F.floor(rest / 3600).cast("int"), F.floor((rest % 3600) / 60).cast("int"),
                                (rest % 60).cast("decimal(16,6)"))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zone-less timestamp read as UTC.

    Computed from the date and time parts, so it is the same in every
    session time zone and strictly increasing with the timestamp.
    """
    t = _col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    micros_of_day = (F.hour(t).cast("bigint") * 3600 + F.minute(t).cast("bigint") * 60) * 1_000_000 \
        + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("bigint")
    return days * 86_400_000_000 + micros_of_day


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a zone-less timestamp read as UTC."""
    return F.floor(epoch_micros(ts) / 1_000_000).cast("bigint")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (zone-less timestamps), truncated toward zero."""
    diff = epoch_micros(end) - epoch_micros(start)
    return (F.signum(diff) * F.floor(F.abs(diff) / 1_000_000)).cast("bigint")


_CAMEL_BREAK = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")


def snake_case(name: str) -> str:
    """``Trip_Dropoff_DateTime`` -> ``trip_dropoff_date_time``.

    An underscore goes before each capital that follows a lower-case
    letter or a digit, then the whole name is lower-cased.
    """
    return _CAMEL_BREAK.sub("_", name).lower()


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Make the reusable expressions callable from SQL as temporary functions."""
    cases = " ".join(f"WHEN {k} THEN '{v}'" for k, v in PAYMENT_TYPE_LABELS.items())
    statements = {
        "payment_type_description": (
            f"CREATE OR REPLACE TEMPORARY FUNCTION payment_type_description(code BIGINT) "
            f"RETURNS STRING RETURN CASE code {cases} ELSE '{PAYMENT_TYPE_OTHER}' END"),
        "trip_key": (
            "CREATE OR REPLACE TEMPORARY FUNCTION trip_key(vendor BIGINT, pickup TIMESTAMP_NTZ) "
            "RETURNS STRING RETURN md5(concat(CAST(vendor AS STRING), '-', "
            "format_string('%04d-%02d-%02d %02d:%02d:%02d', year(pickup), month(pickup), "
            "day(pickup), hour(pickup), minute(pickup), second(pickup))))"),
        "whole_number": (
            "CREATE OR REPLACE TEMPORARY FUNCTION whole_number(x DOUBLE) RETURNS BIGINT "
            "RETURN CASE WHEN x % 1 = 0 THEN try_cast(x AS BIGINT) END"),
    }
    for sql in statements.values():
        spark.sql(sql)
    return list(statements)


def run_sql(spark: SparkSession, text: str, **params) -> DataFrame:
    """Run SQL text with named parameters (``:name`` markers)."""
    return spark.sql(text, args=params or None)
