"""Calendar arithmetic on wall-clock timestamps.

``date_trunc`` and ``unix_timestamp`` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These expressions are independent of the time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return F.to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month containing ``timestamp``."""
    return F.trunc(F.to_date(timestamp), "month")


def minute_of_day(timestamp: Column | str) -> Column:
    """Return the number of whole minutes since midnight."""
    return F.hour(timestamp) * 60 + F.minute(timestamp)
