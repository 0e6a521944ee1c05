"""Structured Streaming versions of the incremental jobs.

Source tables arrive as Parquet files in a landing folder, written in
arrival (``ingested_at``) order; the file source picks them up oldest first,
``maxFilesPerTrigger`` at a time.  Progress (offsets and operator state)
lives in a checkpoint folder under the shared folder, so a stopped query
restarted on the same checkpoint continues where it left off: processed
files are never read again and state is restored.

Results are kept in versioned tables (``hiremart.sinks.versioned``).  Inside
``foreachBatch`` every micro-batch's updated rows are appended to the table's
change log under the batch's epoch (a replayed epoch already stored is
skipped), and every ``compact_every`` batches, and once the stream has drained,
the pending changes are folded into a new table version by key: the latest
row per key wins.  A micro-batch therefore costs the size of the batch, not
of the table, and replays after a failure change nothing, which gives
exactly-once results on top of the at-least-once batch delivery.

* ``qualifying_transitions_daily`` - distinct 701->702 transitions per day;
  exact duplicates count once whenever they arrive (dedup state keeps every
  transition key, so nothing is dropped for lateness).
* ``late_arrivals_daily`` - rows per arrival day, how many arrived more than
  a day after they happened, and how many are undated.
* ``nps_upsert`` - evaluations scoped and shaped like the survey mart and
  upserted by ``eval_id`` as they arrive.

``hiremart.streaming.qualifying`` follows applications over two streams.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.functions.timecalc import day_of
from hiremart.operators.dedupe import keep_greatest
from hiremart.operators.history import is_qualifying
from hiremart.operators.scope import applications_in_scope
from hiremart.plans.marts import CONTRACTS, shape_nps
from hiremart.sinks.versioned import ChangeLog, VersionedTable
from hiremart.sources.schemas import SOURCE_SCHEMAS
from hiremart.sources.tenant import Sources

DAILY_QUALIFYING_SCHEMA = "day date, qualifying_transitions bigint"
LATE_ARRIVALS_SCHEMA = "day date, arrived bigint, late bigint, undated bigint"
TRANSITION_KEY = ["app_id", "from_step", "to_step", "state_change_date"]


def arrival_stream(spark: SparkSession, landing: str, table: str, files_per_trigger: int = 1) -> DataFrame:
    """Read a landing folder of ``table`` files as a stream, oldest files first."""
    return (spark.readStream.schema(SOURCE_SCHEMAS[table])
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("latestFirst", "false")
            .option("recursiveFileLookup", "true")
            .parquet(landing))


def qualifying_transitions_daily(history: DataFrame) -> DataFrame:
    """Streaming count of distinct qualifying transitions per change day."""
    return (history.where(is_qualifying() & F.col("state_change_date").isNotNull())
            .dropDuplicates(TRANSITION_KEY)
            .groupBy(day_of(F.col("state_change_date")).alias("day"))
            .agg(F.count(F.lit(1)).alias("qualifying_transitions")))


def late_arrivals_daily(history: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Streaming counts per arrival day: arrived, late (> 24 h after the change) and undated."""
    late = F.col("ingested_at") > F.col("state_change_date") + F.make_dt_interval(
        F.lit(0), F.lit(late_after_hours))
    return (history.groupBy(day_of(F.col("ingested_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("arrived"),
                 F.count(F.when(late, F.lit(1))).alias("late"),
                 F.count(F.when(F.col("state_change_date").isNull(), F.lit(1))).alias("undated")))


Derive = Callable[[DataFrame], tuple[DataFrame, dict[str, str]]]


def _append_batches(log: ChangeLog, compact_every: int,
                    shape: Callable[[DataFrame], DataFrame] | None = None, derive: Derive | None = None):
    def apply(batch: DataFrame, epoch: int) -> None:
        log.append(shape(batch) if shape else batch, epoch)
        if (epoch + 1) % compact_every == 0:
            log.compact(derive)
    return apply


def run_until_drained(stream: DataFrame, table: VersionedTable, key: str, checkpoint: str,
                      output_mode: str = "update",
                      shape: Callable[[DataFrame], DataFrame] | None = None,
                      compact_every: int = 8, derive: Derive | None = None) -> None:
    """Process everything available now into ``table`` by ``key``, then fold pending changes.

    ``shape`` makes a micro-batch's rows those of the table; ``derive`` is that of ``ChangeLog.compact``.
    """
    log = ChangeLog(table, key)
    query = (stream.writeStream.outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_append_batches(log, max(1, compact_every), shape, derive))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    log.compact(derive)


def read_table(spark: SparkSession, table: VersionedTable) -> DataFrame:
    df = table.read()
    return df if df is not None else spark.createDataFrame([], table.schema)


def run_qualifying_transitions_daily(spark: SparkSession, landing: str, out_dir: str,
                                     files_per_trigger: int = 1) -> DataFrame:
    """Drain the landing folder into ``<out>/qualifying_transitions_daily``; returns the table."""
    table = VersionedTable(spark, f"{out_dir}/qualifying_transitions_daily", DAILY_QUALIFYING_SCHEMA)
    stream = qualifying_transitions_daily(
        arrival_stream(spark, landing, "application_state_history", files_per_trigger))
    run_until_drained(stream, table, "day", f"{out_dir}/_checkpoints/qualifying_transitions_daily")
    return read_table(spark, table)


def run_late_arrivals_daily(spark: SparkSession, landing: str, out_dir: str,
                            files_per_trigger: int = 1) -> DataFrame:
    """Drain the landing folder into ``<out>/late_arrivals_daily``; returns the table."""
    table = VersionedTable(spark, f"{out_dir}/late_arrivals_daily", LATE_ARRIVALS_SCHEMA)
    stream = late_arrivals_daily(
        arrival_stream(spark, landing, "application_state_history", files_per_trigger))
    run_until_drained(stream, table, "day", f"{out_dir}/_checkpoints/late_arrivals_daily")
    return read_table(spark, table)


def run_nps_upsert(spark: SparkSession, landing: str, source_root: str, out_dir: str,
                   files_per_trigger: int = 1) -> DataFrame:
    """Upsert arriving evaluations into ``<out>/nps`` using the tenant's current static tables."""
    src = Sources(spark, source_root, validate=("application", "opening", "step_status"))
    table = VersionedTable(spark, f"{out_dir}/nps", CONTRACTS["nps"].ddl())

    def shape(batch: DataFrame) -> DataFrame:
        # A re-delivered evaluation may arrive twice in one micro-batch: keep
        # its latest arrival so the upsert sees each eval_id once.
        latest = keep_greatest(batch, ["eval_id"], ["ingested_at"])
        # Only the batch's own applications go on to the scope and the mart's joins.
        ids = latest.select(F.col("application_id").alias("app_id")).distinct()
        own = src.application.join(ids, "app_id", "left_semi")
        return shape_nps(latest, applications_in_scope(own, src.opening), src.step_status)

    stream = arrival_stream(spark, landing, "evaluation", files_per_trigger)
    run_until_drained(stream, table, "eval_id", f"{out_dir}/_checkpoints/nps", "append", shape)
    return read_table(spark, table)
