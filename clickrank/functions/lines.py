"""The log-line rule: which text lines are behaviour events, and their fields.

A line is ``user_id,item_id,category_id,behavior,ts_s``: comma separated, no
header, no quoting.  It is valid when its whole text matches ``LINE_PATTERN``
and the three 64-bit fields (user, item, time) and the 32-bit category parse
without overflow.  A sign and leading zeros are allowed; padding, decimals, a
byte-order mark, a trailing carriage return or tab, or a wrong separator make
a line invalid.  Fields after the fifth are ignored.  The behaviour is kept
exactly as written, case, spaces and quotes included, and may be empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a valid line.  ``\z`` is the very end of the text: unlike ``$`` it
# does not match before a trailing line terminator.
LINE_PATTERN = r"^[+-]?[0-9]+,[+-]?[0-9]+,[+-]?[0-9]+,[^,]*,[+-]?[0-9]+(,|\z)"

EVENT_COLUMNS = ("user_id", "item_id", "category_id", "behavior", "ts_s")


def line_parts(value: Column) -> Column:
    """The texts between a line's commas; what follows the fifth comma stays in one piece."""
    return F.split(value, ",", 6)


def line_fields(value: Column, parts: Column | None = None) -> dict[str, Column]:
    """Typed fields of a line; a field is null when it does not parse.

    Only meaningful together with :func:`line_is_valid`, which checks the
    shape of the whole line and that every numeric field parsed.  ``parts`` are
    the line's :func:`line_parts`, if they are at hand.
    """
    parts = line_parts(value) if parts is None else parts
    return {
        "user_id": F.get(parts, 0).try_cast("long"),
        "item_id": F.get(parts, 1).try_cast("long"),
        "category_id": F.get(parts, 2).try_cast("int"),
        "behavior": F.get(parts, 3),
        "ts_s": F.get(parts, 4).try_cast("long"),
    }


def line_is_valid(value: Column, fields: dict[str, Column] | None = None) -> Column:
    """True when ``value`` is a well-formed event line; false (never null) otherwise."""
    f = fields or line_fields(value)
    ok = (
        value.rlike(LINE_PATTERN)
        & f["user_id"].isNotNull()
        & f["item_id"].isNotNull()
        & f["category_id"].isNotNull()
        & f["ts_s"].isNotNull()
    )
    return F.coalesce(ok, F.lit(False))


def decode_utf8(value: Column) -> Column:
    """Decode bytes as UTF-8; each ill-formed byte sequence becomes one U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def event_line(
    user_id: Column, item_id: Column, category_id: Column, behavior: Column, ts_s: Column
) -> Column:
    """Render an event as a log line: plain decimals, behaviour as stored."""
    return F.concat_ws(
        ",",
        user_id.cast("string"),
        item_id.cast("string"),
        category_id.cast("string"),
        behavior,
        ts_s.cast("string"),
    )
