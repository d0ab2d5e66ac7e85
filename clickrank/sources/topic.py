"""Message-topic records: Kafka when a broker is configured, else a stored copy.

A record has the Kafka source schema: topic, partition, offset, timestamp,
timestampType, key and value (bytes).  ``TopicSource`` names where records
come from: either Kafka bootstrap servers and a topic, or a folder or file
of records already landed in Parquet with that schema (an archive or an
export of the topic).  Jobs take a ``TopicSource`` and read it as a bounded
batch (every retained offset) or as a stream; sinks write records the same
two ways.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DEFAULT_TOPIC = "hotitems"

RECORD_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
    ]
)


@dataclass(frozen=True)
class TopicSource:
    """Where topic records come from.

    ``servers`` set: read topic ``topic`` from Kafka.  Otherwise ``path`` is a
    Parquet file, folder or glob of stored records.
    """

    topic: str = DEFAULT_TOPIC
    servers: str | None = None
    path: str | None = None
    options: dict = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Every retained record, from the earliest to the latest offset, as a batch."""
        if self.servers:
            return (
                spark.read.format("kafka")
                .option("kafka.bootstrap.servers", self.servers)
                .option("subscribe", self.topic)
                .option("startingOffsets", "earliest")
                .option("endingOffsets", "latest")
                .options(**self.options)
                .load()
            )
        return spark.read.schema(RECORD_SCHEMA).parquet(self._path())

    def read_sent_between(self, spark: SparkSession, from_ts: str, to_ts: str) -> DataFrame:
        """Records whose send time t has ``from_ts <= t < to_ts``, both in UTC.

        From Kafka only the offsets of that time range are fetched; from a
        stored copy the range is a filter pushed to the Parquet scan.
        """
        lo, hi = F.to_timestamp(F.lit(f"{from_ts}+00:00")), F.to_timestamp(F.lit(f"{to_ts}+00:00"))
        if self.servers:
            start_ms = spark.range(1).select(F.unix_millis(lo)).first()[0]
            end_ms = spark.range(1).select(F.unix_millis(hi)).first()[0]
            df = (
                spark.read.format("kafka")
                .option("kafka.bootstrap.servers", self.servers)
                .option("subscribe", self.topic)
                .option("startingTimestamp", str(start_ms))
                .option("endingTimestamp", str(end_ms))
                .options(**self.options)
                .load()
            )
        else:
            df = self.read(spark)
        return df.where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi))

    def read_stream(
        self, spark: SparkSession, max_files_per_trigger: int | None = None, closing_dir: str | None = None
    ) -> DataFrame:
        """Records as an unbounded stream; progress is kept in the query's checkpoint.

        ``closing_dir`` names a folder of extra records read as a second
        stream, where a finite replay appends its closing record.
        """
        if self.servers:
            records = (
                spark.readStream.format("kafka")
                .option("kafka.bootstrap.servers", self.servers)
                .option("subscribe", self.topic)
                .option("startingOffsets", "earliest")
                .options(**self.options)
                .load()
                .select(*RECORD_SCHEMA.names)
            )
        else:
            r = spark.readStream.schema(RECORD_SCHEMA)
            if max_files_per_trigger:
                r = r.option("maxFilesPerTrigger", max_files_per_trigger)
            records = r.parquet(self._path())
        if closing_dir:
            spark.createDataFrame([], RECORD_SCHEMA).write.mode("append").parquet(closing_dir)
            records = records.unionByName(spark.readStream.schema(RECORD_SCHEMA).parquet(closing_dir))
        return records

    def _path(self) -> str:
        if not self.path:
            raise ValueError("a TopicSource needs Kafka servers or a path of stored records")
        return self.path


def stored_topic(path: str, topic: str = DEFAULT_TOPIC) -> TopicSource:
    """A stored copy of topic records at ``path`` (a Parquet file, folder or glob)."""
    # A file stream needs a glob or folder, so a single file is named as a glob.
    if path.endswith(".parquet") and "*" not in path:
        path = path[: -len(".parquet")] + "*.parquet"
    return TopicSource(topic=topic, path=path)


@dataclass(frozen=True)
class TopicSink:
    """Where records are published: Kafka, or a Parquet folder of records."""

    topic: str = DEFAULT_TOPIC
    servers: str | None = None
    path: str | None = None

    def write(self, records: DataFrame) -> None:
        """Publish a batch of ``key``/``value`` records (binary or string columns)."""
        if self.servers:
            records.select("key", "value").write.format("kafka").option(
                "kafka.bootstrap.servers", self.servers
            ).option("topic", self.topic).save()
        else:
            records.select(F.lit(self.topic).alias("topic"), "key", "value").write.mode(
                "append"
            ).parquet(self._path())

    def write_batch(self, records: DataFrame, batch_id: int) -> None:
        """Publish a numbered batch; in a folder, a repeated batch replaces its earlier attempt."""
        if self.servers:
            self.write(records)
        else:
            records.select(F.lit(self.topic).alias("topic"), "key", "value").write.mode("overwrite").parquet(
                f"{self._path()}/batch_id={batch_id}"
            )

    def stream_writer(self, records: DataFrame, checkpoint: str):
        """A DataStreamWriter that publishes each micro-batch once per checkpointed batch."""
        if self.servers:
            return (
                records.select("key", "value")
                .writeStream.format("kafka")
                .option("kafka.bootstrap.servers", self.servers)
                .option("topic", self.topic)
                .option("checkpointLocation", checkpoint)
            )
        return (
            records.select(F.lit(self.topic).alias("topic"), "key", "value")
            .writeStream.format("parquet")
            .option("path", self._path())
            .option("checkpointLocation", checkpoint)
        )

    def read_back(self, spark: SparkSession) -> DataFrame:
        if self.servers:
            return TopicSource(self.topic, self.servers).read(spark).select("topic", "key", "value")
        return spark.read.parquet(self._path()).select("topic", "key", "value")

    def _path(self) -> str:
        if not self.path:
            raise ValueError("a TopicSink needs Kafka servers or a path")
        return self.path
