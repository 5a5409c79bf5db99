"""Broker input: text records from one Kafka topic.

The Kafka source tracks consumed offsets in the query checkpoint, so a
restarted query resumes after the last committed batch.  It needs the
``spark-sql-kafka`` package on the classpath; the record shape produced here
(topic, partition, offset, key, value, ts) is the one the word-count jobs
consume, so they run unchanged on the broker or on a replayed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_kafka_records(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
                       max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream of (topic, partition, offset, key, value, ts) with key and value as UTF-8 text."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return kafka_payload(reader.load())


def kafka_payload(raw: DataFrame) -> DataFrame:
    """Kafka's binary record columns as text record columns."""
    return raw.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value"), F.col("timestamp").alias("ts"))
