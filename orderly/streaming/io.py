"""Stream sources and sinks, and running a stream over everything available.

Sources
  * :func:`stream_table` reads one Parquet table of a folder as a file stream.
  * :func:`kafka_envelope` maps a Kafka source to the message envelope.

Sinks
  * :func:`run_append` appends rows to a Parquet table; the file sink's log
    makes each batch land exactly once across restarts.
  * :func:`run_changelog` writes every micro-batch of an update-mode query to
    a new folder below ``<path>/batch_id=<n>``; :func:`read_changelog` reads the
    last attempt at each batch, and :func:`latest_per_key` the newest row of
    each key.

Both run with ``trigger(availableNow=True)``: everything present is
processed, in as many micro-batches as the source's limits give, and the
query stops; rerun with the same checkpoint to continue where it left off.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Sequence
from time import time_ns

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

ENVELOPE = ("seq bigint, part_no int, msg_offset bigint, msg_time timestamp_ntz, "
            "msg_key string, value string")

#: Bytes of files in a micro-batch.
MICRO_BATCH = 4 << 30


def stream_table(spark: SparkSession, folder: str, name: str, schema: StructType | str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files named ``<name>.parquet`` or ``<name>/*.parquet`` in ``folder``.

    The schema is declared (given, or taken once from the table) as file
    streams require.  A missing table is an error.  Micro-batches take
    ``max_files_per_trigger`` files, or else about :data:`MICRO_BATCH` bytes, oldest
    files first.  Where results depend on the order of arrival and files don't follow it,
    use :func:`orderly.streaming.replay.replay`.
    """
    path = f"{folder.rstrip('/')}/{name}*.parquet"
    found = spark.read.parquet(path).schema
    r = spark.readStream.schema(found if schema is None else schema)
    if max_files_per_trigger:
        return r.option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(path)
    return r.option("maxBytesPerTrigger", str(MICRO_BATCH)).parquet(path)


def kafka_envelope(kafka: DataFrame, seq_header: str = "seq") -> DataFrame:
    """The message envelope from a Kafka source (``includeHeaders`` on).

    ``part_no`` and ``msg_offset`` are the Kafka partition and offset; the
    arrival order ``seq`` across topics is taken from a producer header.  The
    topic's name is kept in ``topic``.
    """
    seq = F.expr(f"cast(cast(filter(headers, h -> h.key = '{seq_header}')[0].value as string) as bigint)")
    return kafka.select(
        seq.alias("seq"), F.col("partition").alias("part_no"), F.col("offset").alias("msg_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("msg_time"), F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"), "topic")


def run_append(df: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = (),
               wait: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet table until the available input is processed.

    With ``wait=False`` the query is returned running, so that several
    queries of one job (a result and its quarantine) proceed together.
    """
    w = (df.writeStream.format("parquet").outputMode("append").option("path", path)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if partition_by:
        w = w.partitionBy(*partition_by)
    q = w.start()
    if wait:
        await_all([q])
    return q


def run_changelog(df: DataFrame, path: str, checkpoint: str, output_mode: str = "update",
                  wait: bool = True, step: Callable[[DataFrame, DataFrame, int], DataFrame] | None = None,
                  schema: str = "") -> StreamingQuery:
    """Write each micro-batch of an aggregating stream to a new folder below ``<path>/batch_id=<n>``.

    With a ``step``, what it makes of the micro-batch and the changelog of earlier ones is written
    instead; ``schema`` is then that of the changelog.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if step is not None:
            log = changelog(batch.sparkSession, path, schema)
            batch = step(batch, log.where(F.col("batch_id") < batch_id), batch_id)
        # A batch replayed after a failure is a later attempt; readers take the last one only,
        # which is what makes the changelog exactly-once.
        batch.write.mode("errorifexists").parquet(f"{path}/batch_id={batch_id}/attempt={time_ns()}")

    q = (df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    if wait:
        await_all([q])
    return q


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for every query; the first failure is raised after all have stopped.

    Rows (or groups of rows, if they were counted together first) that a watermark dropped are reported by a warning.
    """
    error, late, running = None, {}, list(queries)
    while running:
        for q in list(running):
            try:
                stopped = q.awaitTermination(1)
            except Exception as err:
                error, stopped = error or err, True
            # Only the latest batches are kept, so they are looked at while the query runs.
            late.update({(q.runId, p.batchId): sum(s.numRowsDroppedByWatermark for s in p.stateOperators) for p in q.recentProgress})
            if stopped:
                running.remove(q)
    if sum(late.values()):
        warnings.warn(f"{sum(late.values())} rows came later than the watermark allows and are not in the result", stacklevel=2)
    if error is not None:
        raise error


def read_changelog(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of every written batch with its ``batch_id``, or None if no batch was written."""
    try:
        log = spark.read.option("basePath", path).parquet(f"{path}/batch_id=*/attempt=*")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return None
    # One small row for each batch; without the broadcast, all rows of a batch would meet in one task.
    last = F.broadcast(log.groupBy("batch_id").agg(F.max("attempt").alias("attempt")))
    return log.join(last, ["batch_id", "attempt"], "left_semi").drop("attempt")


def changelog(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of every written batch with its ``batch_id``; none if no batch was written."""
    log = read_changelog(spark, path)
    return spark.createDataFrame([], f"{schema}, batch_id int") if log is None else log


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType | str) -> DataFrame:
    """The newest row of each key across all written batches of a changelog."""
    log = read_changelog(spark, path)
    if log is None:
        return spark.createDataFrame([], schema)
    cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    rec = F.struct(*[F.col(c) for c in cols])
    return (log.groupBy(*keys).agg(F.max_by(rec, F.col("batch_id")).alias("__r"))
            .select(*keys, *[F.col(f"__r.{c}").alias(c) for c in cols]))
