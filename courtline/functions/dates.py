"""Date parsing that never guesses a format.

A box-score date counts only when it is a real calendar day written exactly
``yyyy-MM-dd``; feed dates may add ``T`` and a time of day. Anything else
becomes null instead of raising, so one bad line cannot stop a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z is the very end; $ would also match before a final line break.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
FEED_DATE_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
                     r"(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?\z")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c) -> Column:
    """Parse text written exactly ``yyyy-MM-dd`` as a date; else null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def feed_date(c) -> Column:
    """Parse a feed date: ``yyyy-MM-dd``, optionally followed by ``T`` and a time."""
    c = _col(c)
    day = F.substring(c, 1, 10)
    return F.when(c.rlike(FEED_DATE_PATTERN), F.try_to_date(day, "yyyy-MM-dd"))


def require_iso_date(c) -> Column:
    """True for null and for a real date written yyyy-MM-dd; any other text stops the job."""
    c = _col(c)
    return F.when(c.isNull() | iso_date(c).isNotNull(), True).otherwise(
        F.raise_error(F.concat(F.lit("not a date written yyyy-MM-dd: "), c)).cast("boolean"))


def month_label(c) -> Column:
    """The month of a date as yyyy-MM, by which tables of lines and team-games are partitioned."""
    return F.date_format(_col(c), "yyyy-MM")


def year_at_least(c, year: int) -> Column:
    """``year(c) >= year`` written as a range, so it can reach the scan; nulls fail."""
    return _col(c) >= F.make_date(F.lit(year), F.lit(1), F.lit(1))
