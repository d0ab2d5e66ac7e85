"""Ingest: raw log lines and topic records into typed behaviour events.

Every row is tagged valid or malformed in one pass; valid rows become events
and malformed rows go, unchanged, to a quarantine.  Nothing is trimmed,
unquoted or repaired: a line either follows the line rule or is set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.functions.lines import EVENT_COLUMNS, decode_utf8, line_fields, line_is_valid, line_parts

TOPIC_KEY = ("topic", "partition", "offset")


def tag_lines(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Add ``is_valid`` and the five event fields (null where the line is malformed).

    A line is split and checked once.  Plain columns would be worked out again
    wherever a field or a later filter refers to them; rows of a generator are not.
    """
    parts = lines.select("*", _once(line_parts(F.col(text_col))).alias("_parts"))
    fields = line_fields(F.col(text_col), F.col("_parts"))
    valid = line_is_valid(F.col(text_col), fields)
    line = F.struct(valid.alias("is_valid"), *[c.alias(n) for n, c in fields.items()])
    valid = F.col("_line.is_valid")
    return parts.select("*", _once(line).alias("_line")).select(
        *lines.columns,
        valid.alias("is_valid"),
        *[F.when(valid, F.col(f"_line.{n}")).alias(n) for n in fields],
    )


def _once(value: Column) -> Column:
    """``value`` as the only row of a generator."""
    return F.explode_outer(F.array(value))


def parse_lines(lines: DataFrame, keep: list[str] | tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Valid lines as events: ``keep`` columns, then the five event columns."""
    return tag_lines(lines).where("is_valid").select(*keep, *EVENT_COLUMNS)


def malformed_lines(
    lines: DataFrame, keep: list[str] | tuple[str, ...] = ("line_id", "file_name", "line_no", "value")
) -> DataFrame:
    """Lines that the line rule rejects, exactly as stored."""
    return tag_lines(lines).where(~F.col("is_valid")).select(*keep)


def tag_records(records: DataFrame) -> DataFrame:
    """Decode topic values as UTF-8 and tag them; a null value is malformed."""
    decoded = records.withColumn("_text", decode_utf8(F.col("value")))
    return tag_lines(decoded, "_text")


def parse_records(records: DataFrame, keep: tuple[str, ...] = TOPIC_KEY) -> DataFrame:
    """Valid topic records as events, identified by topic, partition and offset."""
    return tag_records(records).where("is_valid").select(*keep, *EVENT_COLUMNS)


def malformed_records(records: DataFrame) -> DataFrame:
    """Records the line rule rejects, with their raw bytes (null stays null)."""
    return tag_records(records).where(~F.col("is_valid")).select(*TOPIC_KEY, "value")


class MalformedInputError(ValueError):
    """Raised when strict ingest meets a line that breaks the line rule."""


def first_malformed(lines: DataFrame) -> list:
    """At most one malformed line, the one with the smallest line_id.

    ``min_by`` is a partial aggregate, so finding it is one pass with a
    single-row shuffle, whatever the size of the input.
    """
    bad = malformed_lines(lines)
    row = bad.agg(
        F.min_by(F.struct("line_id", "file_name", "line_no"), F.col("line_id")).alias("first"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    return [] if row is None or row["n"] == 0 else [row["first"], row["n"]]


def check_all_valid(lines: DataFrame) -> None:
    """Fail with an error naming a malformed line when there is one."""
    found = first_malformed(lines)
    if found:
        first, n = found
        raise MalformedInputError(
            f"{n} malformed line(s); first is line {first['line_no']} of "
            f"{first['file_name']} (line_id {first['line_id']})"
        )
