"""Trading-calendar expressions.

FX instruments on the ``ny1700`` session close every day from 17:00 to 17:15
New York time and from Friday 17:00 to Sunday 17:15; New York local time
follows US daylight saving. ``always`` sessions (crypto) never close.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEW_YORK = "America/New_York"
CLOSE_MINUTE = 17 * 60  # 17:00 local, minute of day
OPEN_MINUTE = 17 * 60 + 15  # 17:15 local: the session's first minute
SESSION_LENGTH = 1440 - (OPEN_MINUTE - CLOSE_MINUTE)  # 1,425 minutes


def ny_local(ts: Column) -> Column:
    return F.from_utc_timestamp(ts, NEW_YORK)


def ny_minute_of_day(ts: Column) -> Column:
    local = ny_local(ts)
    return F.hour(local) * 60 + F.minute(local)


def ny_weekday(ts: Column) -> Column:
    """Monday 0 to Sunday 6, in New York local time."""
    return F.weekday(ny_local(ts))


def ny1700_closed(ts: Column) -> Column:
    lm = ny_minute_of_day(ts)
    wd = ny_weekday(ts)
    daily_pause = (lm >= CLOSE_MINUTE) & (lm < OPEN_MINUTE)
    weekend = ((wd == 4) & (lm >= CLOSE_MINUTE)) | (wd == 5) | ((wd == 6) & (lm < OPEN_MINUTE))
    return daily_pause | weekend


def is_open(ts: Column, session: Column) -> Column:
    """True when the instrument's session is open at ``ts``; null for unknown sessions."""
    return (
        F.when(session == "always", F.lit(True))
        .when(session == "ny1700", ~ny1700_closed(ts))
    )


def session_minute(ts: Column, session: Column) -> Column:
    """Minutes since the New York session opened: 17:15 is 1 and 16:59 is 1,425."""
    return F.when(
        session == "ny1700",
        (F.pmod(ny_minute_of_day(ts) - OPEN_MINUTE, F.lit(1440)) + 1).cast("int"),
    )
