"""Text functions: whitespace tokens and locale-independent lower-casing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than the five separators of a
# classic line tokenizer: space, tab, line feed, carriage return, form feed.
# Vertical tab, no-break space, zero-width space and every other character
# belong to tokens.  Splitting on ``\s+`` would be wrong: it also splits on
# vertical tab and yields empty strings at the edges.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Array of the tokens of ``text`` in order; empty for blank text, null for null.

    Evaluated JVM-side by ``regexp_extract_all`` so it stays inside
    whole-stage code generation; never produces empty tokens.
    """
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)


def token_count(text: Column | str) -> Column:
    """Number of tokens of ``text`` as a bigint (0 for null or blank text)."""
    return F.coalesce(F.size(tokens(text)), F.lit(0)).cast("bigint")


def lower_case(text: Column | str) -> Column:
    """Lower-case by the Unicode default full mapping, independent of locale.

    The full mapping includes the final-sigma rule and the expanding mapping of
    dotted capital I.  Plain ``lower`` would follow the JVM's default locale (a
    Turkish one makes a dotless i of ``I``); under the UNICODE collation it
    doesn't.  The result is an ordinary string again.  Null stays null.
    """
    return F.collate(F.lower(F.collate(_col(text), "UNICODE")), "UTF8_BINARY")


def hour_start(ts: Column | str) -> Column:
    """Wall-clock timestamp (without zone) truncated to the hour.

    Built from the value's own fields, so the result is a TIMESTAMP_NTZ and
    does not depend on the session time zone.
    """
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                F.lit(0), F.lit(0))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less wall-clock timestamp.

    Computed from calendar fields, independent of the session time zone.
    """
    t = _col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    micros_of_day = (F.hour(t).cast("bigint") * 3600000000 + F.minute(t).cast("bigint") * 60000000
                     + (F.date_part(F.lit("SECOND"), t) * 1000000).cast("bigint"))
    return days * 86400000000 + micros_of_day


def epoch_millis(ts: Column | str) -> Column:
    """Milliseconds since 1970-01-01 of a zone-less timestamp, truncated."""
    return F.floor(epoch_micros(ts) / 1000).cast("bigint")


def event_time(ts: Column | str) -> Column:
    """The instant (TIMESTAMP) of a zone-less UTC wall-clock timestamp.

    Watermarks need an instant; this reads the wall clock as UTC whatever
    the session time zone is.
    """
    return F.timestamp_micros(epoch_micros(ts))
