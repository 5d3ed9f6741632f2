"""UTC calendar parts of epoch seconds, independent of the session time zone.

Dates come from whole-day arithmetic (``date_from_unix_date``), so results do
not change with ``spark.sql.session.timeZone`` and stay inside codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_day_number(epoch: Column) -> Column:
    """Days since 1970-01-01 of an epoch-seconds value, rounding toward the past."""
    return ((epoch - F.pmod(epoch, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).cast("int")


def utc_date(epoch: Column) -> Column:
    return F.date_from_unix_date(utc_day_number(epoch))


def utc_year(epoch: Column) -> Column:
    return F.year(utc_date(epoch))


def utc_month(epoch: Column) -> Column:
    return F.month(utc_date(epoch))


def utc_day(epoch: Column) -> Column:
    return F.dayofmonth(utc_date(epoch))


def utc_datetime_text(epoch: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of the UTC time, zero-padded, 24-hour clock."""
    second_of_day = F.pmod(epoch, F.lit(SECONDS_PER_DAY))

    def two_digits(c: Column) -> Column:
        return F.lpad(c.cast("int").cast("string"), 2, "0")

    return F.concat(
        utc_date(epoch).cast("string"),
        F.lit(" "),
        two_digits(F.floor(second_of_day / 3600)),
        F.lit(":"),
        two_digits(F.floor(F.pmod(second_of_day, F.lit(3600)) / 60)),
        F.lit(":"),
        two_digits(F.pmod(second_of_day, F.lit(60))),
    )


def month_label(year: Column, month: Column) -> Column:
    """Unpadded 'YYYY-M' label, such as '2000-3'."""
    return F.concat(year.cast("string"), F.lit("-"), month.cast("string"))


def fractional_year(year: Column, month: Column) -> Column:
    """year + (month - 1) / 12, the time axis of the monthly series."""
    return year.cast("double") + (month.cast("double") - 1.0) / 12.0
