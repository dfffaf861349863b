"""Streaming ingest, upsert, counting and alerting over arriving report files.

Exactly-once results come from two mechanisms: the Parquet file sink commits
each micro-batch once through its metadata log (a batch re-run after a crash
is recognised and skipped), and ``foreachBatch`` writers give every batch a
folder named after its stream and number, so a replayed batch replaces only its own rows.
A stream keeps its name in its checkpoint, so any number of streams can fill one table.
State that must outlive a batch - rows already seen, crashes already counted per day,
half of a pair of records - lives in Spark's checkpointed state store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.functions.time import MICROS_PER_DAY, is_late, micros_between, utc_date
from crashlens.plans.current import upsert_current_crashes
from crashlens.schemas import TABLES

LATENESS_ALLOWANCE = "30 days"


def arriving(spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None,
             bytes_per_batch: str | None = None) -> DataFrame:
    """Stream of table ``table`` rows from Parquet files arriving in ``source_dir``.

    Files are found in sub-folders too, and only the table's own columns are
    kept: folder names of the form ``key=value`` never add partition columns.
    A micro-batch takes all files that wait, or as many as the limits allow.
    """
    schema = TABLES[table]
    limits = {"maxFilesPerTrigger": files_per_batch, "maxBytesPerTrigger": bytes_per_batch}
    return (spark.readStream.schema(schema).options(**{k: v for k, v in limits.items() if v is not None})
            .option("recursiveFileLookup", "true").parquet(source_dir).select(*schema.fieldNames()))


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` to finish, re-raising its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def write_updates(stream: DataFrame, write: Callable[[DataFrame, str], None], checkpoint: str, mode: str = "append") -> StreamingQuery:
    """Pass every micro-batch to ``write`` with an id that no other batch of any stream has, and that a replay repeats.

    The id joins the batch number to the stream's own id, which Spark creates with the checkpoint.
    """
    spark, own = stream.sparkSession, []

    def each(batch: DataFrame, number: int) -> None:
        if not own:
            own.append(spark.read.schema("id string").json(f"{checkpoint}/metadata").first()["id"])
        write(batch, f"{own[0]}-{number}")

    return stream.writeStream.outputMode(mode).foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_updates(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """All rows that ``write_updates`` streams stored under ``table_path``; none if there is no table yet."""
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(table_path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


# ------------------------------------------------------------ current crash upsert
def current_crash_upsert(stream: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Merge every micro-batch of crash versions into the current-crash table; several streams may share it."""
    spark = stream.sparkSession
    return write_updates(stream, lambda batch, update: upsert_current_crashes(spark, table_path, batch, update), checkpoint)


# --------------------------------------------------------------------- units ingest
def distinct_rows_ingest(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Append rows not seen before (all columns equal, NULLs equal) to a Parquet table.

    Rows already appended are remembered in the state store, so a repeat in a
    later batch or after a restart is never appended again.
    """
    return (stream.dropDuplicates().writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(target))


# ------------------------------------------------------------------- charges ingest
def append_exactly_once(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Append every row, genuine repeats included, each micro-batch committed once."""
    return (stream.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(target))


# --------------------------------------------------------------- daily crash counts
DAILY_CRASHES = "day date, CRASH_ID long"


def daily_crash_counts(stream: DataFrame, result_path: str, checkpoint: str) -> StreamingQuery:
    """Live distinct-crash counts per UTC crash day; late reports still update their day.

    Each (day, crash) pair that a stream hasn't seen is stored once.  Several streams may fill one
    table, also with reports of the same crash.  Read the result with ``read_daily_counts``.
    """
    days = (stream.where(F.col("CRASH_TS").isNotNull())
            .select(utc_date("CRASH_TS").alias("day"), "CRASH_ID")
            .dropDuplicates(["day", "CRASH_ID"]))
    return write_updates(days, lambda batch, update: batch.write.mode("overwrite").parquet(f"{result_path}/update={update}"), checkpoint)


def read_daily_counts(spark: SparkSession, result_path: str) -> DataFrame:
    """Distinct crashes of every day that has any."""
    return read_updates(spark, result_path, DAILY_CRASHES).distinct().groupBy("day").agg(F.count(F.lit(1)).alias("crashes"))


def merge_daily_updates(spark: SparkSession, result_path: str, new_path: str) -> None:
    """Start a new table at ``new_path`` with each stored pair once, so that later reads open fewer files."""
    read_updates(spark, result_path, DAILY_CRASHES).distinct().write.parquet(f"{new_path}/update=merged")


def daily_crash_counts_watermarked(stream: DataFrame, target: str, checkpoint: str,
                                   lateness: str = LATENESS_ALLOWANCE) -> StreamingQuery:
    """Final distinct-crash counts per UTC crash day, emitted once a day is older
    than the watermark (latest crash time seen minus ``lateness``).

    Reports for a day that is already final are dropped; state for finished
    days is discarded, so state stays bounded by the lateness allowance.  As
    for any chain of stateful operators in Spark, rows are checked for
    lateness against the previous micro-batch's watermark, so a report that
    arrives in the very batch that finalises its day still counts.
    """
    days = (stream.where(F.col("CRASH_TS").isNotNull())
            .withWatermark("CRASH_TS", lateness)
            .select("CRASH_ID", F.window("CRASH_TS", "1 day").alias("w"))
            .dropDuplicates(["CRASH_ID", "w"])
            .groupBy("w").agg(F.count(F.lit(1)).alias("crashes"))
            .select(utc_date(F.col("w.start")).alias("day"), "crashes"))
    return (days.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(target))


# -------------------------------------------------------------------- late alerts
def late_report_alerts(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """One alert per crash version arriving more than 30 days after the crash.

    Versions already alerted are remembered (only late versions enter the
    state), so a repeated row or a replayed batch raises no second alert.
    """
    alerts = (stream.where(F.col("CRASH_TS").isNotNull() & is_late("CRASH_TS", "REPORTED_TS"))
              .dropDuplicates(["CRASH_ID", "AMEND_NBR"])
              .select("CRASH_ID", "AMEND_NBR", "REPORTED_TS",
                      F.floor(micros_between("CRASH_TS", "REPORTED_TS") / MICROS_PER_DAY).cast("long")
                      .alias("lag_days")))
    return (alerts.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(target))


# ------------------------------------------------------------ fatal crash notices
NOTICES = "CRASH_ID long, first_reported_ts timestamp"


def fatal_crash_notices(crashes: DataFrame, persons: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Append one notice per crash once its report and the record of a killed person have both arrived.

    The two streams may bring them in any order and any time apart.  Per crash the state holds the lowest
    report time and when each of the two records was first seen, by the batch's own clock, which a replay
    repeats.  The notice belongs to the batch that brought the later one, so no other batch adds it again.
    Reports are expected in the order of REPORTED_TS.  Read the notices with ``read_notices``.
    """
    now, never = F.current_timestamp(), F.lit(None).cast("timestamp")
    reports = crashes.select("CRASH_ID", "REPORTED_TS", now.alias("report_seen"), never.alias("death_seen"))
    deaths = (persons.where(F.col("PRSN_INJRY_SEV_ID") == "KILLED")
              .select("CRASH_ID", never.alias("REPORTED_TS"), never.alias("report_seen"), now.alias("death_seen")))
    seen = reports.unionByName(deaths).where(F.col("CRASH_ID").isNotNull()).groupBy("CRASH_ID").agg(
        F.min("REPORTED_TS").alias("first_reported_ts"), F.min("report_seen").alias("report_seen"), F.min("death_seen").alias("death_seen"))
    # Not "=": a clock set back must not lose a notice; one that is then repeated is merged on reading.
    complete = F.col("report_seen").isNotNull() & F.col("death_seen").isNotNull() & (F.greatest("report_seen", "death_seen") >= now)
    notices = seen.where(complete).select("CRASH_ID", "first_reported_ts")
    return write_updates(notices, lambda batch, update: batch.write.mode("overwrite").parquet(f"{table_path}/update={update}"), checkpoint, "update")


def read_notices(spark: SparkSession, table_path: str) -> DataFrame:
    return read_updates(spark, table_path, NOTICES).groupBy("CRASH_ID").agg(F.min("first_reported_ts").alias("first_reported_ts"))
