"""Date, timestamp and release season expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import convert_timezone, element_at, lit, when

SEASON_MONTHS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Fall": (9, 10, 11),
}
HOLIDAY_MONTHS = (11, 12)

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD string, returning null for invalid dates or other formats.

    A plain cast would also accept "2016" and padded strings, producing spurious release dates.
    """
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to TIMESTAMP_NTZ in UTC, regardless of the session time zone."""
    return convert_timezone(None, lit("UTC"), timestamp)


def season(date: Column | str) -> Column:
    """Return the name of the season that the date falls in."""
    season_by_month = {
        month: name for name, months in SEASON_MONTHS.items() for month in months
    }
    return element_at(
        lit([season_by_month[month] for month in range(1, 13)]), F.month(date)
    )
