"""Collector log files: folders of text files, one event line per line.

``read_log_lines`` turns files into (file_name, line_no, value) rows.  Lines
end at line feeds only, so a carriage return or tab at the end of a line stays
part of it, exactly as the line rule expects.  A final line feed ends the last
line; it does not start an empty one.

Spark gives byte ranges of a large file to separate tasks.  A line's number is
its place in its range plus the lines of the ranges before, which are counted
first; only these counts are gathered, one row for each range.  Spark's reader
drops a byte-order mark at the start of a file.  Its three bytes are then
missing from the file's lines, and the mark is put back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"


def read_log_lines(spark: SparkSession, folder: str | list[str], pattern: str = "*") -> DataFrame:
    """Every line of the uncompressed files in ``folder`` matching ``pattern``, with its file and line number.

    ``folder`` may also be a list of files.  A file that is empty, or holds a
    byte-order mark alone, has no lines.
    """
    lines = (
        spark.read.option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(folder)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("start"),
            F.col("_metadata.file_size").alias("size"),
            F.monotonically_increasing_id().alias("place"),
            "value",
        )
    )
    ranges = lines.groupBy("file_name", "start").agg(
        F.min("place").alias("first"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.octet_length("value") + 1).alias("read"),
        F.max("size").alias("size"),
    )
    file = Window.partitionBy("file_name")
    before = file.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        "file_name",
        "start",
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"),
        (F.sum("read").over(file) < F.col("size")).alias("marked"),
    )
    line_no = F.col("place") + F.col("shift")
    value = F.when(F.col("marked") & (line_no == 1), F.concat(F.lit(BYTE_ORDER_MARK), "value")).otherwise(F.col("value"))
    return lines.drop("size").join(ranges, ["file_name", "start"]).select("file_name", line_no.cast("int").alias("line_no"), value.alias("value"))


def write_lines(lines: DataFrame, folder: str, value_col: str = "value") -> None:
    """Write text lines, each followed by one line feed, as text files in ``folder``."""
    lines.select(value_col).write.mode("overwrite").option("lineSep", "\n").text(folder)
