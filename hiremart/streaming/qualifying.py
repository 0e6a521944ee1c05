"""Time to qualify, as it happens, from the streams of applications and transitions.

Both streams feed one aggregation by application, whose state keeps what is
known of each: when it was created and when it last qualified.  Without a
watermark nothing is too late, and in whichever order an application and its
transitions arrive, the row comes out whole.

An application that has not qualified within ``overdue_days`` is reported
overdue.  Time is told by the arrivals themselves: the latest ``ingested_at`` so
far is kept with the report table.  Whenever pending changes are folded into the
table, waiting applications whose time has passed turn overdue there, also those
about which nothing new arrived.  A later qualifying transition corrects them.

The state holds one row per application; choose the RocksDB state store where
that exceeds the executors' memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.functions.timecalc import clamped_millis_between, epoch_micros
from hiremart.operators.history import is_qualifying
from hiremart.sinks.versioned import VersionedTable
from hiremart.streaming.jobs import arrival_stream, read_table, run_until_drained

QUALIFIED, OVERDUE, WAITING = "qualified", "overdue", "waiting"
REPORT_SCHEMA = "app_id bigint, created_at bigint, ttq bigint, outcome string, seen_at bigint"
CLOCK = "_LATEST_ARRIVAL"
_DAY = 86_400_000_000


def application_progress(applications: DataFrame, history: DataFrame) -> DataFrame:
    """``app_id``, ``created_date``, ``qualified``, ``qualified_at`` and ``ingested_at`` (the latest) from both streams."""
    events = applications.select("app_id", "created_date").unionByName(
        history.select("app_id", "ingested_at", is_qualifying().alias("qualified"),
                       F.when(is_qualifying(), F.col("state_change_date")).alias("qualified_at")), allowMissingColumns=True)
    return events.groupBy("app_id").agg(
        *(F.max(c).alias(c) for c in ("created_date", "qualified", "qualified_at", "ingested_at")))


def report_rows(progress: DataFrame) -> DataFrame:
    """Progress in the columns of the report; nobody is overdue yet.  Times are microseconds."""
    ttq = F.coalesce(clamped_millis_between(F.col("created_date"), F.col("qualified_at")), F.lit(0).cast("long"))
    return progress.select(
        "app_id", epoch_micros(F.col("created_date")).alias("created_at"), F.when(F.col("qualified"), ttq).alias("ttq"),
        F.when(F.col("qualified"), QUALIFIED).otherwise(WAITING).alias("outcome"), epoch_micros(F.col("ingested_at")).alias("seen_at"))


def overdue_by_now(table: VersionedTable, overdue_days: int):
    """What to upsert for some changes: they themselves, and the waiting applications whose time has passed."""
    def derive(changes: DataFrame) -> tuple[DataFrame, dict[str, str]]:
        latest = changes.agg(F.max("seen_at")).first()[0]
        known = table.note(CLOCK) if table.exists() else None
        times = [int(t) for t in (latest, known) if t is not None]
        # Transitions of an application that has not arrived yet wait in the stream's state.
        rows = changes.where(F.col("created_at").isNotNull())
        if not times:
            return rows, {}
        late = (F.col("outcome") == WAITING) & (F.col("created_at") < max(times) - overdue_days * _DAY)
        if table.exists():
            rows = rows.unionByName(table.read().where(late).join(changes.select("app_id"), "app_id", "left_anti"))
        return rows.withColumn("outcome", F.when(late, OVERDUE).otherwise(F.col("outcome"))), {CLOCK: str(max(times))}
    return derive


def run_time_to_qualify(spark: SparkSession, applications: str, history: str, out_dir: str, overdue_days: int = 30,
                        files_per_trigger: int = 1, compact_every: int = 8) -> DataFrame:
    """Drain both landing folders into ``<out>/time_to_qualify``; returns ``app_id``, ``ttq`` and ``outcome``.

    ``compact_every`` micro-batches the report is brought up to date, and at the end.
    """
    table = VersionedTable(spark, f"{out_dir}/time_to_qualify", REPORT_SCHEMA)
    progress = application_progress(arrival_stream(spark, applications, "application", files_per_trigger),
                                    arrival_stream(spark, history, "application_state_history", files_per_trigger))
    run_until_drained(progress, table, "app_id", f"{out_dir}/_checkpoints/time_to_qualify", shape=report_rows,
                      compact_every=compact_every, derive=overdue_by_now(table, overdue_days))
    return read_table(spark, table).select("app_id", "ttq", "outcome")
