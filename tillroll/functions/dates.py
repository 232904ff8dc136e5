"""Calendar attributes of a date column (ISO weekday and week, English names)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(d: Column) -> dict[str, Column]:
    """The twelve attributes of a calendar day, keyed by output column name.

    Weekdays are ISO (Monday 1 .. Sunday 7), the week is the ISO week even where
    it belongs to the neighbouring year, and names are upper-case English.
    """
    weekday = (F.weekday(d) + 1).cast("int")
    return {
        "day_of_year_number": F.dayofyear(d).cast("int"),
        "day_of_month_number": F.dayofmonth(d).cast("int"),
        "day_of_week_number": weekday,
        "day_name": F.upper(F.date_format(d, "EEEE")),
        "weekend_flag": weekday >= 6,
        "week_of_year_number": F.weekofyear(d).cast("int"),
        "month_value": F.month(d).cast("int"),
        "month_name": F.upper(F.date_format(d, "MMMM")),
        "year_month": F.date_format(d, "yyyy-MM"),
        "quarter_value": F.quarter(d).cast("int"),
        "year_quarter": F.concat_ws("-", F.year(d).cast("string"), F.quarter(d).cast("string")),
        "year_value": F.year(d).cast("int"),
    }
