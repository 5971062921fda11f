"""Event times: strict ISO-8601 parsing and the publish path's instant format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 date-time with a T, seconds, 0 to 9 fraction digits and a zone
# of Z or +hh:mm / -hh:mm.  Bare dates, a space for the T or a missing zone do
# not match.
ISO_INSTANT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
)

# Epoch seconds of 0001-01-01T00:00:00Z and of 10000-01-01T00:00:00Z.
MIN_EPOCH_SECONDS = -62135596800
END_EPOCH_SECONDS = 253402300800


def parse_instant(text: Column) -> Column:
    """The instant ``text`` names, in UTC and truncated to microseconds; else null.

    The pattern check comes first because a plain cast also takes bare dates
    and times without a zone.
    """
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def from_epoch_seconds(seconds: Column) -> Column:
    """Instant from epoch seconds (fractions kept to microseconds), years 1-9999 only."""
    return F.when(
        (seconds >= F.lit(MIN_EPOCH_SECONDS)) & (seconds < F.lit(END_EPOCH_SECONDS)),
        F.timestamp_seconds(seconds),
    )


def format_instant(ts: Column) -> Column:
    """ISO-8601 UTC text with the fewest of 0, 3 or 6 fraction digits that are exact.

    ``2024-01-05T08:30:00Z``, ``2024-01-05T08:30:00.250Z`` or
    ``2024-01-05T08:30:00.250001Z``.
    """
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    fraction = (
        F.when(micros == 0, F.lit(""))
        .when(micros % 1000 == 0, F.concat(F.lit("."), F.lpad((micros / 1000).cast("int").cast("string"), 3, "0")))
        .otherwise(F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    )
    return F.when(ts.isNotNull(), F.concat(base, fraction, F.lit("Z")))


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
