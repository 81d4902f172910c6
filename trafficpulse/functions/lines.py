"""Parsing and formatting of access-log lines.

A line holds seven fields separated by single spaces::

    <ip> <event time> <method> <url> <status> <response time> <session id>

The event time is ISO-8601 text with a ``Z`` or ``+hh:mm`` offset; the seconds may be
left out at an exact minute and the fraction has 1 to 9 digits.  Every expression here is
a built-in Spark column expression, so parsing runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trafficpulse.functions.timecols import truncate_to_millis, utc_text

# Reasons a record is rejected, in the order they are tested.
MISSING_FIELD = "missing_field"
BAD_TIMESTAMP = "bad_timestamp"
BAD_STATUS = "bad_status"
REJECT_REASONS = (MISSING_FIELD, BAD_TIMESTAMP, BAD_STATUS)

# Exact shape of an event time; \A and \z anchor the whole token (``$`` would also match
# before a trailing line break).
EVENT_TIME_SHAPE = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}"
    r"(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})\z"
)
# A well-shaped event time at an exact minute has no seconds; ":00" is inserted before
# the zone so the built-in timestamp cast reads it.  The cast keeps the written offset,
# truncates the fraction to microseconds and rejects impossible calendar values such as
# month 13, February 30 or hour 24.
MINUTE_ONLY = r"^(.{16})([Z+-])"
# An optionally signed decimal integer with ASCII digits; leading zeros allowed.
INTEGER_SHAPE = r"\A[+-]?[0-9]+\z"

N_FIELDS = 7


def tokens(value: Column) -> Column:
    """Split a line at every single space, keeping empty and trailing tokens."""
    return F.split(value, " ", -1)


def token(toks: Column, i: int) -> Column:
    """Token ``i`` (0-based) or null when the line is shorter."""
    return F.get(toks, i)


def parse_event_time(text: Column) -> Column:
    """Instant of an event-time token truncated to ms, or null when it is not valid."""
    parsed = F.regexp_replace(text, MINUTE_ONLY, "$1:00$2").try_cast("timestamp")
    return F.when(text.rlike(EVENT_TIME_SHAPE), truncate_to_millis(parsed))


def parse_int32(text: Column) -> Column:
    """Value of a signed decimal integer token that fits 32 bits, else null."""
    return F.when(text.rlike(INTEGER_SHAPE), text.try_cast("int"))


def lacks_field(value: Column) -> Column:
    """True when a line has too few fields."""
    toks = tokens(value)
    return value.isNull() | (F.size(toks) < N_FIELDS) | (token(toks, N_FIELDS - 1) == "")


def first_failure(missing: Column, ts: Column, response_code: Column) -> Column:
    """First reason to reject a line, from :func:`lacks_field` and its parsed time and status."""
    return (
        F.when(missing, F.lit(MISSING_FIELD))
        .when(ts.isNull(), F.lit(BAD_TIMESTAMP))
        .when(response_code.isNull(), F.lit(BAD_STATUS))
    )


def reject_reason(value: Column) -> Column:
    """First reason a line fails to parse, or null for an accepted line."""
    toks = tokens(value)
    return first_failure(lacks_field(value), parse_event_time(token(toks, 1)), parse_int32(token(toks, 4)))


def request_fields(value: Column) -> list[Column]:
    """Typed request columns of a line (meaningful for accepted lines only)."""
    toks = tokens(value)
    return [
        token(toks, 0).alias("ip_addr"),
        parse_event_time(token(toks, 1)).alias("ts"),
        token(toks, 2).alias("method"),
        token(toks, 3).alias("url"),
        parse_int32(token(toks, 4)).alias("response_code"),
        parse_int32(token(toks, 5)).alias("response_time"),
        token(toks, 6).alias("session_id"),
    ]


def _plain_field(c: Column) -> Column:
    """True when a text field can be written as one token."""
    return c.isNotNull() & (c != "") & ~c.contains(" ")


def exportable(ip_addr: Column, method: Column, url: Column, response_code: Column,
               session_id: Column, ts: Column) -> Column:
    """Rows whose fields can be written as a line the parser reads back unchanged."""
    return (
        _plain_field(ip_addr) & _plain_field(method) & _plain_field(url)
        & _plain_field(session_id) & response_code.isNotNull() & ts.isNotNull()
    )


def format_line(ip_addr: Column, ts: Column, method: Column, url: Column,
                response_code: Column, response_time: Column, session_id: Column) -> Column:
    """Access-log line of a typed request; ``-`` stands for a missing response time.

    The event time is written in UTC with seconds and milliseconds, in any session
    time zone.
    """
    when_text = F.concat(utc_text(ts, 3), F.lit("Z"))
    return F.concat_ws(
        " ",
        ip_addr,
        when_text,
        method,
        url,
        response_code.cast("string"),
        F.coalesce(response_time.cast("string"), F.lit("-")),
        session_id,
    )
