"""UTC date and string conversions for epoch seconds, using arithmetic to avoid depending on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400

# Supported range: years 1 to 9999. Timestamps outside it convert to a null date.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

ISO_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z\z"


def floor_to(epoch: Column, seconds: int) -> Column:
    """Round ``epoch`` down to a multiple of ``seconds``."""
    return F.try_subtract(epoch, F.pmod(epoch, F.lit(seconds)))


def shift_epoch(epoch: Column, seconds: int) -> Column:
    """Add a signed offset in seconds, leaving ``epoch`` unchanged on overflow."""
    return F.coalesce(F.try_add(epoch, F.lit(seconds)), epoch)


def utc_date(epoch: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.when(
        epoch.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS),
        F.date_from_unix_date(F.floor(epoch / DAY).cast("int")),
    )


def week_start(epoch: Column) -> Column:
    """Return the Monday on or before the UTC date of ``epoch``."""
    date = utc_date(epoch)
    return F.date_sub(date, F.weekday(date))


def iso_text(epoch: Column) -> Column:
    """Epoch seconds written like ``2023-10-15T19:58:40Z``."""
    time_parts = [
        F.lpad(F.floor(F.pmod(epoch, F.lit(period)) / unit).cast("string"), 2, "0")
        for period, unit in ((DAY, HOUR), (HOUR, MINUTE), (MINUTE, 1))
    ]
    return F.concat(
        utc_date(epoch).cast("string"),
        F.lit("T"),
        F.concat_ws(":", *time_parts),
        F.lit("Z"),
    )


def iso_seconds(text: Column) -> Column:
    """Parse the exact `iso_text` format into epoch seconds. Return null for other formats or invalid timestamps."""
    midnight = F.unix_date(text.substr(1, 10).try_cast("date")).cast("bigint") * DAY
    hours, minutes, seconds = (
        text.substr(start, 2).try_cast("int") for start in (12, 15, 18)
    )
    return F.when(
        text.rlike(ISO_PATTERN), midnight + hours * HOUR + minutes * MINUTE + seconds
    )
