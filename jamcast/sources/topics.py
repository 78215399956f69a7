"""Topics for speed messages, backed by Kafka or a file system directory."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from jamcast.sources import schemas
from jamcast.sources.files import read_table, stream_table

_KAFKA_SCHEME = "kafka://"
_OFFSET_BITS = 48
# Maximum number of records per micro-batch when processing a backlog.
OFFSETS_PER_BATCH = 1_000_000_000
# Kafka header holding a published reading's event time in epoch microseconds; empty if the time is null.
_TIME_HEADER = "reading_time"


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Publishing appends files, and streams read new files incrementally."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return read_table(spark, self.path, schemas.MESSAGES)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages as they arrive."""
        return stream_table(spark, self.path, schemas.MESSAGES)

    def publish(self, messages: DataFrame) -> None:
        """Append a batch of messages."""
        messages.write.parquet(self.path, mode="append")

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        """Return an unstarted writer that appends a stream of messages."""
        return messages.writeStream.foreachBatch(lambda batch, _: self.publish(batch))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the Spark Kafka connector on the classpath; ``options`` are passed to it."""

    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers, **defaults, **self.options}

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages still retained by the brokers."""
        options = self._options(subscribe=self.name, includeHeaders="true")
        return from_kafka_records(spark.read.load(format="kafka", **options))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages as they arrive, starting from the earliest offsets on the first run."""
        offset_options = {
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(OFFSETS_PER_BATCH),
        }
        options = self._options(
            subscribe=self.name, includeHeaders="true", **offset_options
        )
        return from_kafka_records(spark.readStream.load(format="kafka", **options))

    def publish(self, messages: DataFrame) -> None:
        """Publish a batch of messages."""
        to_kafka_records(messages).write.save(
            format="kafka", **self._options(topic=self.name)
        )

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        """Return an unstarted writer that publishes a stream of messages."""
        return (
            to_kafka_records(messages)
            .writeStream.format("kafka")
            .options(**self._options(topic=self.name))
        )


Topic = FolderTopic | KafkaTopic


def topic_at(location: str) -> Topic:
    """Return the topic for ``kafka://host:port[,host:port]/name[?option=value&...]`` or a file system path."""
    if not location.startswith(_KAFKA_SCHEME):
        return FolderTopic(location)
    url = urlsplit(location)
    name = url.path.strip("/")
    if not url.netloc or not name:
        raise ValueError(f"expected {_KAFKA_SCHEME}<brokers>/<topic>, got {location!r}")
    return KafkaTopic(url.netloc, name, dict(parse_qsl(url.query)))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema, deriving ``message_id`` from the partition and offset.

    Both ``ts`` and ``received_at`` use the event time header if present, and the record timestamp otherwise.
    """
    header = F.get(F.filter("headers", lambda header: header["key"] == _TIME_HEADER), 0)
    header_ts = F.timestamp_micros(header["value"].cast("string").try_cast("long"))
    message_ts = F.when(header.isNull(), F.col("timestamp")).otherwise(header_ts)
    return records.select(
        (
            F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col("offset")
        ).alias("message_id"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("payload"),
        message_ts.alias("ts"),
        message_ts.alias("received_at"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by the Kafka sink."""
    micros = F.coalesce(F.unix_micros("ts").cast("string"), F.lit("")).cast("binary")
    headers = F.array(F.struct(F.lit(_TIME_HEADER).alias("key"), micros.alias("value")))
    return messages.select(
        F.col("message_key").alias("key"),
        F.col("payload").alias("value"),
        headers.alias("headers"),
    )
