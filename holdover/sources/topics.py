"""File-backed and Kafka topics: ordered logs that producers publish to and jobs subscribe to."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdover.functions.times import parse_payload_time
from holdover.sources.schemas import require_schema
from holdover.sources.tables import stream_files
from holdover.storage import Folder

EVENT_TIME_HEADER = "event_time"
_PARTITION_BITS = 16


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a folder of Parquet files. Subscribers see each published batch as new files."""

    spark: SparkSession
    path: str
    schema: str

    def publish(self, df: DataFrame) -> None:
        require_schema(df, self.schema, self.path).write.mode("append").parquet(
            self.path
        )

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def subscribe(self, **options) -> DataFrame:
        Folder(self.spark, self.path).make()
        return stream_files(self.spark, self.path, self.schema, **options)


def subscribe_kafka(
    spark: SparkSession, servers: str, topic: str, **options
) -> DataFrame:
    """Stream a Kafka topic as messages. Spark's Kafka connector must be on the classpath."""
    settings = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        **options,
    }
    return kafka_records_to_messages(
        spark.readStream.format("kafka").options(includeHeaders=True, **settings).load()
    )


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema.

    The record's timestamp is the publish time. It is also the event time, unless an ``event_time``
    header provides one in the payload timestamp format.
    """
    header_value = F.get(
        F.filter("headers", lambda header: header["key"] == EVENT_TIME_HEADER), 0
    )["value"]
    return records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        F.col("value").alias("payload"),
        F.coalesce(parse_payload_time(header_value.cast("string")), "timestamp").alias(
            "event_time"
        ),
        F.col("timestamp").alias("publish_time"),
    )
