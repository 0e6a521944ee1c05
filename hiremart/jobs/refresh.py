"""Refresh jobs: rebuild marts from a source tenant into a destination tenant.

A destination tenant is a folder holding one versioned table per mart
(``<dest>/<mart>/``), an append-only audit table (``<dest>/_audit/refresh_runs``)
and run folders with staged rows (``<dest>/_runs/<mart>/<run>``).

``refresh_mart`` validates both tenants before reading and publishes the mart
as a new table version.  A first refresh writes the table directly; later ones
store the mart in the run folder (so that merging and counting do not recompute
it) and upsert it by the mart key.  Rows whose keys left the scope stay in the
target, and a rerun over unchanged sources publishes an identical version.

With ``delivered`` a refresh also takes in the source's next delivery.
``refresh_changed`` recomputes only the application rows that a delivery can
affect.  ``purge_confidential`` removes published rows of requisitions that are
no longer public and makes the versions that hold them unreadable.
``compare_versions`` counts what changed between two versions of a mart.

``refresh_with_history`` also keeps what a mart said before, by day.

``refresh_tenant`` runs all four marts and records one audit row per mart.
A failure never reports Success: the mart's row says Failed with the error,
and the job raises once every mart has been attempted.  ``refresh_tenants`` does
this for many tenants, of which none stops another.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.operators import scope
from hiremart.operators.conform import conform_records
from hiremart.plans.marts import (CONTRACTS, MART_KEY_COLUMNS, MART_PLANS, MART_SOURCES, key_range_filters,
                                  qualified_apls_mart)
from hiremart.session import shared_dir
from hiremart.sinks.periods import PERIOD_SCHEMA, record_period
from hiremart.sinks.versioned import VersionedTable, remove, upsert
from hiremart.sources.delivery import affected_applications, after_delivery, narrowed_to, read_delivery
from hiremart.sources.tenant import (SourceTenant, Sources, Tenant, TenantError, discard_dir, make_dirs,
                                     path_exists)

MARTS = ("position", "qualified_apls", "rejected_apls", "nps")
SUCCESS, FAILED = "Success", "Failed"

STATUS_SCHEMA = "mart string, selected_keys bigint, loaded_rows bigint, status string, error string"
AUDIT_SCHEMA = ("run_id string, source_tenant string, destination_tenant string, mart string, "
                "selected_keys bigint, loaded_rows bigint, status string, error string, "
                "version bigint, finished_at timestamp")


class RefreshFailed(RuntimeError):
    """At least one mart could not be refreshed; ``report`` holds the status rows."""

    def __init__(self, message: str, report: DataFrame | None = None):
        super().__init__(message)
        self.report = report


def _key_selector(mart: str, src: Sources) -> DataFrame:
    if mart == "position":
        return scope.keys_positions(src.req_positions, src.opening)
    if mart == "qualified_apls":
        return scope.keys_applications(src.application, src.opening)
    if mart == "rejected_apls":
        return scope.keys_rejected(src.application, src.opening)
    if mart == "nps":
        return scope.keys_evaluations(src.evaluation, src.application, src.opening)
    raise ValueError(f"unknown mart {mart!r}")


def mart_sources(spark: SparkSession, source_root: str, mart: str, delivered: bool = False) -> Sources:
    """The source tables that ``mart`` reads, with the tenant's next delivery taken in if ``delivered``."""
    if mart not in MART_PLANS:
        raise ValueError(f"unknown mart {mart!r}")
    src = Sources(spark, source_root, validate=MART_SOURCES[mart])
    return after_delivery(src, read_delivery(spark, source_root)) if delivered else src


def selected_keys(spark: SparkSession, source_root: str, mart: str, delivered: bool = False) -> DataFrame:
    """The distinct in-scope keys of ``mart``."""
    return _key_selector(mart, mart_sources(spark, source_root, mart, delivered))


def mart_rows(spark: SparkSession, source_root: str, mart: str,
              key_range: tuple[int, int] | None = None) -> DataFrame:
    """The freshly computed rows of ``mart`` (a lazy plan), optionally for a key range only."""
    src = mart_sources(spark, source_root, mart)
    if key_range is not None:
        src = src.restricted(key_range_filters(mart, *key_range))
    return MART_PLANS[mart](src)


def mart_table(spark: SparkSession, dest_root: str, mart: str) -> VersionedTable:
    return VersionedTable(spark, Tenant.at(dest_root).table_path(mart), CONTRACTS[mart].ddl())


def validate_tenants(spark: SparkSession, source_root: str, dest_root: str,
                     tables: tuple[str, ...]) -> None:
    """Fail before any read or write when a tenant or source table is missing."""
    SourceTenant.at(source_root).require_tables(spark, tables)
    Tenant.at(dest_root).require(spark)


def run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


@dataclass
class MartResult:
    mart: str
    selected_keys: int | None
    loaded_rows: int | None
    status: str
    error: str | None
    version: int | None = None


def stage(df: DataFrame, path: str, schema: str) -> DataFrame:
    """Write ``df`` once and read it back, so later steps reuse the rows."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def refresh_mart(spark: SparkSession, source_root: str, dest_root: str, mart: str,
                 run: str | None = None, delivered: bool = False, keep_versions: int | None = None) -> MartResult:
    """Recompute ``mart`` and upsert it into the destination tenant.

    Readers see the version before until the new one is complete.  With
    ``keep_versions`` older versions expire afterwards.
    """
    validate_tenants(spark, source_root, dest_root, MART_SOURCES[mart])
    anchor = CONTRACTS[mart].anchor
    src = mart_sources(spark, source_root, mart, delivered)
    table = mart_table(spark, dest_root, mart)
    if table.exists():
        version, loaded = _upsert_stored(table, MART_PLANS[mart](src), mart, dest_root, run or run_id(), keep_versions)
    else:
        # The table that holds the mart's key bounds the number of rows; counting it reads only file footers.
        keyed = next(iter(MART_KEY_COLUMNS[mart]))
        version = table.publish(MART_PLANS[mart](src), key=anchor, rows=src.table(keyed).count())
        loaded = table.read(version).count()
    return MartResult(mart, _key_selector(mart, src).distinct().count(), loaded, SUCCESS, None, version)


def _upsert_stored(table: VersionedTable, rows: DataFrame, mart: str, dest_root: str, run: str,
                   keep_versions: int | None = None) -> tuple[int, int]:
    """Upsert costly rows by way of the run folder; returns the version and the number of rows."""
    folder = f"{Tenant.at(dest_root).path}/_runs/{mart}/{run}/incoming-{uuid.uuid4().hex[:8]}"
    incoming = stage(rows, folder, CONTRACTS[mart].ddl())
    version = upsert(table, incoming, CONTRACTS[mart].anchor, keep_versions=keep_versions)
    loaded = incoming.count()
    discard_dir(table.spark, folder)
    return version, loaded


def record_audit(spark: SparkSession, dest_root: str, run: str, source_root: str,
                 results: list[MartResult]) -> None:
    """Append the run's status rows to the destination's audit table."""
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(run, source_root, dest_root, r.mart, r.selected_keys, r.loaded_rows, r.status, r.error,
             r.version, now) for r in results]
    audit = f"{Tenant.at(dest_root).path}/_audit/refresh_runs"
    spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(audit)


def status_frame(spark: SparkSession, results: list[MartResult]) -> DataFrame:
    return spark.createDataFrame(
        [(r.mart, r.selected_keys, r.loaded_rows, r.status, r.error) for r in results], STATUS_SCHEMA)


def _failure(mart: str, exc: Exception) -> MartResult:
    return MartResult(mart, None, None, FAILED, f"{type(exc).__name__}: {exc}")


def _refresh_marts(spark: SparkSession, source_root: str, dest_root: str, marts: Sequence[str], parallel: int,
                   delivered: bool, keep_versions: int | None, run: str | None = None) -> list[MartResult]:
    """Attempt every mart and record the outcomes in the destination's audit."""
    run = run or run_id()

    def attempt(mart: str) -> MartResult:
        try:
            return refresh_mart(spark, source_root, dest_root, mart, run, delivered, keep_versions)
        except Exception as exc:
            return _failure(mart, exc)

    # The marts are independent Spark jobs; submitting them from parallel
    # threads lets the scheduler fill executors left idle by one mart's
    # last tasks with another mart's work.
    shared_dir(spark)
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(marts)))) as pool:
        results = list(pool.map(attempt, marts))
    record_audit(spark, dest_root, run, source_root, results)
    return results


def refresh_tenant(spark: SparkSession, source_root: str, dest_root: str,
                   marts: tuple[str, ...] = MARTS, raise_on_failure: bool = True,
                   parallel: int = 4, delivered: bool = False, keep_versions: int | None = None) -> DataFrame:
    """Refresh every mart (up to ``parallel`` at once); one status row per mart, raising if any failed.

    ``delivered`` and ``keep_versions`` are those of ``refresh_mart``.
    """
    run = run_id()
    needed = tuple(sorted({t for m in marts for t in MART_SOURCES[m]}))
    try:
        validate_tenants(spark, source_root, dest_root, needed)
    except TenantError as exc:
        results = [MartResult(m, None, None, FAILED, str(exc)) for m in marts]
        report = status_frame(spark, results)
        dest_ok = False
        try:
            dest_ok = Tenant.at(dest_root).exists(spark)
        except TenantError:
            dest_ok = False
        if dest_ok:
            record_audit(spark, dest_root, run, source_root, results)
        if raise_on_failure:
            raise RefreshFailed(str(exc), report) from exc
        return report

    results = _refresh_marts(spark, source_root, dest_root, marts, parallel, delivered, keep_versions, run)
    report = status_frame(spark, results)
    failed = [r.mart for r in results if r.status != SUCCESS]
    if failed and raise_on_failure:
        raise RefreshFailed(f"marts failed: {', '.join(failed)}", report)
    return report


def refresh_tenants(spark: SparkSession, source_roots: Sequence[str], dest_base: str, at_once: int = 2,
                    delivered: bool = False, keep_versions: int | None = None) -> DataFrame:
    """Refresh all marts of many source tenants, each into the tenant of its name under ``dest_base``.

    Returns ``tenant``, ``mart``, ``status``, ``loaded_rows`` and ``error``, one
    row per tenant and mart.  A mart that can't be refreshed is Failed with 0
    rows and the error's text, and stops neither the tenant's other marts nor
    other tenants.  Every destination keeps its own audit.  Two tenants of one
    name would share a destination, so they are refused.
    """
    names = [root.rstrip("/").rpartition("/")[2] for root in source_roots]
    if len(set(names)) < len(names):
        raise TenantError("tenants need different names")

    def attempt(root: str) -> list[MartResult]:
        try:
            dest = create_tenant(spark, f"{dest_base.rstrip('/')}/{SourceTenant.at(root).name}").path
            return _refresh_marts(spark, root, dest, MARTS, len(MARTS), delivered, keep_versions)
        except Exception as exc:  # whatever is wrong with this tenant, the others go on
            return [_failure(m, exc) for m in MARTS]

    shared_dir(spark)
    with ThreadPoolExecutor(max_workers=max(1, at_once)) as pool:
        results = list(pool.map(attempt, source_roots))
    return spark.createDataFrame(
        [(name, r.mart, r.status, r.loaded_rows or 0, r.error) for name, own in zip(names, results) for r in own],
        "tenant string, mart string, status string, loaded_rows bigint, error string")


def create_tenant(spark: SparkSession, dest_root: str) -> Tenant:
    """Create an empty destination tenant folder (validating its name)."""
    tenant = Tenant.at(dest_root)
    make_dirs(spark, tenant.path)
    return tenant


def read_mart(spark: SparkSession, dest_root: str, mart: str) -> DataFrame:
    table = mart_table(spark, dest_root, mart)
    df = table.read()
    if df is None:
        return spark.createDataFrame([], CONTRACTS[mart].ddl())
    return df


def audit_table(spark: SparkSession, dest_root: str) -> DataFrame:
    path = f"{Tenant.at(dest_root).path}/_audit/refresh_runs"
    if not path_exists(spark, path):
        return spark.createDataFrame([], AUDIT_SCHEMA)
    return spark.read.schema(AUDIT_SCHEMA).parquet(path)


def current_columns(df: DataFrame, mart: str) -> DataFrame:
    return df.select(*[F.col(c) for c in CONTRACTS[mart].names])


def upsert_mart(spark: SparkSession, dest_root: str, mart: str, incoming: DataFrame) -> int:
    """Upsert ready mart rows into the destination's table; returns the new version."""
    Tenant.at(dest_root).require(spark)
    rows = incoming.select(*CONTRACTS[mart].names)
    return _upsert_stored(mart_table(spark, dest_root, mart), rows, mart, dest_root, run_id())[0]


def load_extracts(spark: SparkSession, dest_root: str, mart: str, extracts: Sequence[DataFrame]) -> int:
    """Merge extracts on the mart's key, shape them by its contract and upsert them; returns the new version.

    A later extract's columns win for its keys, also when NULL; columns that no
    extract has, and those left NULL, take the contract's defaults.
    """
    return upsert_mart(spark, dest_root, mart, conform_records(CONTRACTS[mart], extracts))


def refresh_changed(spark: SparkSession, source_root: str, dest_root: str) -> MartResult:
    """Take the source's next delivery into the published application mart.

    Only applications that the delivery can affect are computed, from their own
    rows of the source tables, and only the table's buckets that hold them are
    rewritten.  The result is that of a full refresh over the changed tables.
    Applying a delivery twice changes nothing.
    """
    mart = "qualified_apls"
    validate_tenants(spark, source_root, dest_root, MART_SOURCES[mart])
    table = mart_table(spark, dest_root, mart)
    if not table.exists():
        raise TenantError(f"{dest_root} has no {mart} table to bring up to date")
    run = run_id()
    delivery = read_delivery(spark, source_root)
    src = Sources(spark, source_root, validate=MART_SOURCES[mart])
    # Stored, so that Spark knows the size of the set that every table is narrowed to.
    folder = f"{Tenant.at(dest_root).path}/_runs/{mart}/{run}/affected"
    affected = stage(affected_applications(src, delivery), folder, "app_id bigint")
    after = narrowed_to(after_delivery(src, delivery), affected)
    version, loaded = _upsert_stored(table, qualified_apls_mart(after), mart, dest_root, run)
    selected = affected.count()
    discard_dir(spark, folder)
    return MartResult(mart, selected, loaded, SUCCESS, None, version)


def history_table(spark: SparkSession, dest_root: str, mart: str) -> VersionedTable:
    """All published versions of a mart's rows, with their periods of validity."""
    return VersionedTable(spark, Tenant.at(dest_root).table_path(f"{mart}_history"), f"{CONTRACTS[mart].ddl()}, {PERIOD_SCHEMA}")


def refresh_with_history(spark: SparkSession, source_root: str, dest_root: str, mart: str, day: dt.date,
                         delivered: bool = False) -> MartResult:
    """Refresh ``mart`` and take what it says from ``day`` on into its history table.

    A run that stopped between the two steps is mended by running it again.
    """
    result = refresh_mart(spark, source_root, dest_root, mart, delivered=delivered)
    record_period(history_table(spark, dest_root, mart), read_mart(spark, dest_root, mart), CONTRACTS[mart].anchor, day)
    return result


PUBLIC_MARTS = ("qualified_apls", "rejected_apls", "nps")
PURGED_SCHEMA = "run_id string, mart string, row_key bigint, rid bigint, apl_id bigint, purged_at timestamp"


def purge_confidential(spark: SparkSession, source_root: str, dest_root: str, delivered: bool = False) -> DataFrame:
    """Remove published rows whose application has no public requisition; returns ``mart``, ``row_key``, ``rid``, ``apl_id``.

    The rows' keys are recorded in the destination's audit folder first.  Every
    older version of a mart that loses rows expires, so that no reader finds
    them; so do versions that a stopped purge left readable.  The position mart
    covers confidential requisitions and is left alone.
    """
    run = run_id()
    src = mart_sources(spark, source_root, "rejected_apls", delivered)
    Tenant.at(dest_root).require(spark)
    public = src.application.join(scope.public_openings(src.opening), "opening_id", "left_semi").select(F.col("app_id").alias("apl_id"))
    record = f"{Tenant.at(dest_root).path}/_audit/purged_rows/{run}"
    for mart in PUBLIC_MARTS:
        table, key = mart_table(spark, dest_root, mart), CONTRACTS[mart].anchor
        if not table.exists():
            continue
        gone = table.read().join(public, "apl_id", "left_anti").select(
            F.lit(run).alias("run_id"), F.lit(mart).alias("mart"), F.col(key).alias("row_key"), "rid", "apl_id",
            F.current_timestamp().alias("purged_at"))
        gone = stage(gone, f"{record}/{mart}", PURGED_SCHEMA)
        if not gone.isEmpty():
            remove(table, gone.select(F.col("row_key").alias(key)), key)
        table.expire()
    parts = [f"{record}/{mart}" for mart in PUBLIC_MARTS if path_exists(spark, f"{record}/{mart}")]
    purged = spark.read.schema(PURGED_SCHEMA).parquet(*parts) if parts else spark.createDataFrame([], PURGED_SCHEMA)
    return purged.select("mart", "row_key", "rid", "apl_id")


def compare_versions(spark: SparkSession, dest_root: str, mart: str, old: int, new: int) -> DataFrame:
    """``mart``, ``inserted``, ``changed`` and ``unchanged``: rows of version ``new`` against ``old``.

    Rows are matched by the mart's key.  NULL equals NULL, and text compares exactly.
    """
    table, spec = mart_table(spark, dest_root, mart), CONTRACTS[mart]
    values = F.struct(*[c for c in spec.names if c != spec.anchor])
    before = table.read(old).select(spec.anchor, values.alias("before"))
    after = table.read(new).select(spec.anchor, values.alias("after"))
    same = F.col("before").eqNullSafe(F.col("after"))
    counts = {"inserted": F.col("before").isNull(), "changed": F.col("before").isNotNull() & ~same, "unchanged": same}
    return after.join(before, spec.anchor, "left").agg(
        *(F.count(F.when(condition, 1)).alias(name) for name, condition in counts.items())).select(F.lit(mart).alias("mart"), *counts)
