"""Write-audit-publish ingest of delivered event files.

One batch is one file-name day. A run handles all of its days together, as
partition values of the same Spark jobs, while each day is still audited and
published on its own:

1. **Land.** Flattened rows whose event time parses and falls on their file's
   day go to ``landing/events``, one partition per day. Everything else is
   quarantined with its reason (``no_common``, ``null_id``,
   ``bad_timestamp``, ``off_date``). A file that is landed again replaces
   its own rows in both, so nothing is doubled.
2. **Stage.** For each day, the latest delivered copy of every id, among all
   files landed so far, is upserted into that day's published partition; the result is written under
   ``staging/<run_id>`` where readers never look.
3. **Audit.** Staged rows per day are compared with the senders' declared
   counts less the rows that could never load.
4. **Publish.** Passing days replace their published partition from the
   staged copy; failing days leave the published table alone and keep their
   staged data for review.

Only one row per day (the audit outcome) ever reaches the driver. A stopped
run can be restarted with ``resume=True``: files that are part of a published
day according to the audit log are skipped, and any other day is built anew from
all its landed files, also if the stop came while it was being published. Publishing a day is not atomic on plain Parquet (a reader during the
overwrite may briefly see the day missing); one writer is assumed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventyard.functions.files import batch_day, delivery_order
from eventyard.functions.timestamps import parse_event_time, timestamp_literal
from eventyard.operators.audit import expected_rows_by_day
from eventyard.operators.landing import conform_to_fact_schema, landing_rows
from eventyard.operators.merge import upsert
from eventyard.operators.validation import (
    FACT_VALUE_COLUMNS,
    facts_from_events,
    is_loadable,
    latest_per_key,
    with_event_checks,
)
from eventyard.schemas import DELIVERED_EVENT, FACT_COLUMNS, FACT_EVENTS
from eventyard.sources.event_files import read_event_files
from eventyard.sources.tables import Tables
from eventyard.sources.warehouse import FACT_TABLE, Warehouse, new_run_id, work_root

OUTCOME = T.StructType(
    [
        T.StructField("batch_date", T.StringType()),
        T.StructField("files", T.LongType()),
        T.StructField("received_rows", T.LongType()),
        T.StructField("quarantined_rows", T.LongType()),
        T.StructField("loaded_rows", T.LongType()),
        T.StructField("expected_rows", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)
OUTCOME_COLUMNS = [f.name for f in OUTCOME.fields]
AUDIT_LOG = T.StructType(
    OUTCOME.fields
    + [T.StructField("run_id", T.StringType()), T.StructField("audited_at", T.TimestampNTZType())]
)
RAW_COLUMNS = [f.name for f in DELIVERED_EVENT.fields]
STAGE_DAY = "2024-03-14"


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


# ---------------------------------------------------------------- land


def file_names(raw: DataFrame) -> DataFrame:
    """The names of delivered files, read from them once."""
    return raw.select("file_name").distinct().cache()


def land_events(
    wh: Warehouse, raw: DataFrame, loaded_at: str | dt.datetime, on_date_only: bool = False, files: DataFrame | None = None
) -> None:
    """Land delivered rows into ``landing/events``, partitioned by event day.

    Rows whose time does not parse go to the side path ``landing/unparseable``
    (partitioned by file day). With ``on_date_only``, rows dated on another
    day than their file are left to the quarantine. A later file leaves the rows of
    earlier ones alone, and a corrected file replaces all that it had landed, also if
    nothing of it lands now. ``files`` are the :func:`file_names` of ``raw``, if known.
    """
    files = file_names(raw) if files is None else files
    flat = landing_rows(raw, loaded_at).withColumn("_file_day", batch_day(F.col("file_name")))
    landed = flat.where(F.col("batch_id").isNotNull())
    if on_date_only:
        landed = landed.where(F.col("batch_id") == F.col("_file_day"))
    days = files.select(batch_day(F.col("file_name"))) if on_date_only else None
    wh.replace_files(landed.drop("_file_day"), files, wh.landing_path, "batch_id", days)
    side = (
        flat.where(F.col("batch_id").isNull())
        .drop("batch_id", "batch_date")
        .withColumnRenamed("_file_day", "batch_day")
    )
    wh.write_partitions(wh.together(side, "batch_day"), wh.unparseable_path, "batch_day")


def read_landing(wh: Warehouse, days: Iterable[str] | None = None) -> DataFrame:
    df = wh.spark.read.parquet(wh.landing_path).withColumn("batch_id", F.col("batch_id").cast("string")).where("pos >= 0")
    return df if days is None else df.where(F.col("batch_id").isin(list(days)))


def landed_facts(wh: Warehouse, days: Iterable[str]) -> DataFrame:
    """Loadable landed rows of ``days``: fact values plus ``file_name`` and ``pos``."""
    landed = read_landing(wh, days)
    loadable = landed.where(
        F.col("id").isNotNull() & (F.col("batch_id") == batch_day(F.col("file_name")))
    )
    return loadable.select(
        "id", "user_id", "verb", "object", "product",
        parse_event_time(F.col("time_stamp")).alias("time_stamp"),
        "batch_date", "file_name", "pos", "elt_created_at",
    )


def quarantine_rows(wh: Warehouse, checked: DataFrame, files: DataFrame | None = None) -> None:
    """Write each file's set-aside rows with their reason, replacing what that file had."""
    files = file_names(checked) if files is None else files
    bad = checked.where(~is_loadable()).select("file_name", "pos", "id", "common", "reason", "batch_day")
    wh.replace_files(bad, files, f"{wh.quarantine_path}/events", "batch_day", files.select(batch_day(F.col("file_name"))))


SET_ASIDE = T.StructType([T.StructField(c, T.StringType()) for c in ("id", "reason", "batch_day", "file_name")])


def received_rows(wh: Warehouse, days: Iterable[str] | None = None) -> DataFrame:
    """Every row of all files landed so far: id, reason (null if loadable), batch_day, file_name."""
    set_aside = wh.read(f"{wh.quarantine_path}/events", SET_ASIDE).where("reason is not null")
    if not wh.exists(wh.landing_path):
        return set_aside
    landed = read_landing(wh).where(F.col("id").isNotNull() & (F.col("batch_id") == batch_day(F.col("file_name")))).select(
        "id", F.lit(None).cast("string").alias("reason"), F.col("batch_id").alias("batch_day"), "file_name"
    )
    rows = landed.unionByName(set_aside)
    return rows if days is None else rows.where(F.col("batch_day").isin(list(days)))


# ---------------------------------------------------------------- stage


def stage_days(
    wh: Warehouse,
    run_id: str,
    days: list[str],
    loaded_at: str | dt.datetime,
    source: DataFrame | None = None,
) -> DataFrame:
    """Upsert each day's loadable rows into its published partition, under staging.

    ``source`` (fact values with ``file_name`` and ``pos``) defaults to the
    landed rows of ``days``. Returns the staged partitions read back. On any
    error the run's staged output is removed and the error re-raised; the
    published table and other runs' staging are never touched.
    """
    try:
        source = landed_facts(wh, days) if source is None else source
        new = (
            latest_per_key(
                source,
                ["id", "batch_date"],
                delivery_order(F.col("file_name"), F.col("pos")),
                FACT_VALUE_COLUMNS,
            )
            .withColumn("elt_created_at", timestamp_literal(loaded_at))
            .select(*FACT_COLUMNS)
        )
        published = wh.read_facts().where(F.col("batch_date").isin(days))
        wh.write_partitions(wh.together(upsert(published, new, ["id", "batch_date"]), "batch_date"), wh.staging_path(run_id), "batch_date")
    except Exception:
        wh.remove_run(run_id)
        raise
    return read_staged(wh, run_id)


def read_staged(wh: Warehouse, run_id: str) -> DataFrame:
    return wh.read_ordered(wh.staging_path(run_id), FACT_EVENTS)


def read_facts_for_run(wh: Warehouse, run_id: str) -> DataFrame:
    """The fact table as one run sees it: published days overlaid by its staged days."""
    staged = read_staged(wh, run_id)
    staged_days = staged.select("batch_date").distinct()
    published = wh.read_facts().join(staged_days, "batch_date", "left_anti")
    return published.select(*FACT_COLUMNS).unionByName(staged)


# ---------------------------------------------------------------- audit and publish


def batch_outcomes(checked: DataFrame, staged: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per file day of ``checked``: files, rows, quarantined, loaded, expected, status."""
    delivered = checked.groupBy(F.col("batch_day").alias("batch_date")).agg(
        F.count_distinct("file_name").alias("files"),
        F.count(F.lit(1)).alias("received_rows"),
        F.count(F.when(~is_loadable(), True)).alias("quarantined_rows"),
    )
    loaded = staged.groupBy("batch_date").agg(F.count(F.lit(1)).alias("loaded_rows"))
    expected = expected_rows_by_day(checked, manifest)
    out = delivered.join(loaded, "batch_date", "left").join(expected, "batch_date", "left")
    loaded_rows = F.coalesce(F.col("loaded_rows"), F.lit(0)).cast("long")
    expected_rows = F.coalesce(F.col("expected_rows"), F.lit(0)).cast("long")
    return out.select(
        "batch_date",
        F.col("files").cast("long").alias("files"),
        F.col("received_rows").cast("long").alias("received_rows"),
        F.col("quarantined_rows").cast("long").alias("quarantined_rows"),
        loaded_rows.alias("loaded_rows"),
        expected_rows.alias("expected_rows"),
        F.when(loaded_rows == expected_rows, "published").otherwise("rejected").alias("status"),
    )


def publish_days(wh: Warehouse, run_id: str, days: list[str]) -> None:
    """Replace the published partitions of ``days`` with the run's staged copies."""
    if not days:
        return
    staged = read_staged(wh, run_id).where(F.col("batch_date").isin(days))
    wh.write_partitions(staged, wh.table_path(FACT_TABLE), "batch_date")
    for day in days:
        wh.remove_path(f"{wh.staging_path(run_id)}/batch_date={day}")


def settled_files(wh: Warehouse) -> DataFrame:
    """Files of published days whose latest audit covers all files landed for that day."""
    landed = received_rows(wh).select("batch_day", "file_name").distinct()
    stored = landed.groupBy(F.col("batch_day").alias("batch_date")).agg(F.count(F.lit(1)).alias("_stored"))
    whole = latest_outcomes(wh).where("status = 'published'").join(stored, "batch_date").where("files = _stored")
    return landed.join(whole.select(F.col("batch_date").alias("batch_day")), "batch_day", "left_semi").select("file_name")


def latest_outcomes(wh: Warehouse) -> DataFrame:
    log = wh.read(wh.audits_path, AUDIT_LOG)
    latest = F.max_by(F.struct(*OUTCOME_COLUMNS[1:]), F.col("audited_at"))
    return log.groupBy("batch_date").agg(latest.alias("_o")).select(
        "batch_date", *[F.col(f"_o.{c}").alias(c) for c in OUTCOME_COLUMNS[1:]]
    )


# ---------------------------------------------------------------- the run


def ingest_delivered(
    wh: Warehouse,
    raw: DataFrame,
    manifest: DataFrame,
    loaded_at: str | dt.datetime | None = None,
    resume: bool = False,
    only_days: Iterable[str] | None = None,
    publish: bool = True,
) -> DataFrame:
    """Land, stage, audit and publish every file day of ``raw``.

    ``raw`` holds delivered elements (nested fields, ``file_name``, ``pos``).
    Returns the latest outcome of every file day of ``raw``. A day's earlier files
    count, too: late files and redeliveries are merged with all rows landed before.
    ``resume`` leaves out files that an earlier run has fully dealt with.
    ``only_days`` restricts the run to some days; ``publish=False`` stops after
    staging and auditing (nothing is published or logged).
    """
    loaded_at = loaded_at or now_utc()
    run_id = new_run_id()
    rows = raw.select(*RAW_COLUMNS)
    # One value per calendar day delivered.
    files = file_names(rows)
    all_days = sorted(r[0] for r in files.select(batch_day(F.col("file_name"))).distinct().collect())
    if only_days is not None:
        chosen = batch_day(F.col("file_name")).isin(list(only_days))
        rows, files = rows.where(chosen), files.where(chosen)
    if resume:
        settled = f"{wh.root}/settled/{run_id}"  # written, as the run changes what it is derived from
        wh.replace_table(settled_files(wh), settled)
        rows = rows.join(wh.spark.read.parquet(settled), "file_name", "left_anti").select(*RAW_COLUMNS)
        files = files.join(wh.spark.read.parquet(settled), "file_name", "left_anti")
        todo = sorted(r[0] for r in files.select(batch_day(F.col("file_name"))).distinct().collect())
    else:
        todo = all_days if only_days is None else [d for d in all_days if d in set(only_days)]
    if todo:
        land_events(wh, rows, loaded_at, on_date_only=True, files=files)
        quarantine_rows(wh, with_event_checks(rows), files)
        staged = stage_days(wh, run_id, todo, loaded_at)
        outcome = batch_outcomes(received_rows(wh, todo), staged, manifest).collect()
        if not publish:
            return wh.spark.createDataFrame([tuple(r) for r in outcome], OUTCOME)
        publish_days(wh, run_id, [r.batch_date for r in outcome if r.status == "published"])
        audited_at = now_utc()
        log = wh.spark.createDataFrame(
            [(*[r[c] for c in OUTCOME_COLUMNS], run_id, audited_at) for r in outcome], AUDIT_LOG
        )
        wh.append(log, wh.audits_path)
    return latest_outcomes(wh).where(F.col("batch_date").isin(all_days))


def parsed_files(wh: Warehouse, files: str | Iterable[str], run_id: str) -> DataFrame:
    """The elements of delivered files, parsed once and stored under the run's id, as a load reads them several times."""
    path = f"{wh.root}/parsed/{run_id}"
    wh.replace_table(read_event_files(wh.spark, files), path)
    return wh.read_ordered(path, DELIVERED_EVENT)


def ingest_files(
    spark: SparkSession,
    files: str | Iterable[str],
    manifest: DataFrame,
    root: str | None = None,
    **options,
) -> DataFrame:
    """Ingest delivered JSON-array files (paths or folders) into the warehouse at ``root``."""
    wh, run_id = Warehouse(spark, root or work_root(spark)), new_run_id()
    try:
        return ingest_delivered(wh, parsed_files(wh, files, run_id), manifest, **options)
    finally:
        wh.remove_path(f"{wh.root}/parsed/{run_id}")


# ---------------------------------------------------------------- jobs over the events table


def land_raw_files(spark: SparkSession, files: str | Iterable[str], root: str | None = None) -> DataFrame:
    """Land delivered files into a landing zone and read it back."""
    wh = Warehouse(spark, root or work_root(spark))
    raw, loaded_at = read_event_files(spark, files), now_utc()
    land_events(wh, raw, loaded_at)
    return read_landing(wh).select(*landing_rows(raw, loaded_at).columns)


def conform_day(events: DataFrame, day: str, loaded_at: str | dt.datetime) -> DataFrame:
    """Rows that land in partition ``day`` (whatever their file), fitted to the fact columns."""
    rows = landing_rows(events, loaded_at)
    return conform_to_fact_schema(rows.where(F.col("batch_id") == F.lit(day)))


def conform_to_fact_schema_job(spark: SparkSession, tables_dir: str, day: str = STAGE_DAY) -> DataFrame:
    """One day's landed rows with exactly the eight fact columns."""
    return conform_day(Tables(spark, tables_dir).learning_events, day, now_utc())


def stage_batch(spark: SparkSession, tables_dir: str, day: str = STAGE_DAY, root: str | None = None) -> DataFrame:
    """Merge one day's loadable rows into its (empty) published partition under a run id."""
    wh = Warehouse(spark, root or work_root(spark))
    events = Tables(spark, tables_dir).learning_events.where(F.col("file_name").startswith(f"{day}_"))
    land_events(wh, events, now_utc(), on_date_only=True)
    return stage_days(wh, new_run_id(), [day], now_utc())


def upsert_redeliveries(events: DataFrame) -> DataFrame:
    """First deliveries as the target, redeliveries as the source, merged on (id, batch_date)."""
    resend = F.col("file_name").endswith("-resend.json")
    target = facts_from_events(events.where(~resend)).withColumn("from_resend", F.lit(False))
    source = facts_from_events(events.where(resend)).withColumn("from_resend", F.lit(True))
    return upsert(target, source, ["id", "batch_date"])


def upsert_fact_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redelivered rows upserted over first deliveries."""
    return upsert_redeliveries(Tables(spark, tables_dir).learning_events)


def publish_audited_batches(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the whole ingest over the delivered rows and read back the published fact table."""
    t = Tables(spark, tables_dir)
    wh = Warehouse(spark, root or work_root(spark))
    ingest_delivered(wh, t.learning_events, t.delivery_manifest)
    return wh.read_facts()


def write_day_partitioned_facts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store the facts partitioned by day, rewrite one day alone, and read the table back."""
    wh = Warehouse(spark, root or work_root(spark))
    facts = facts_from_events(Tables(spark, tables_dir).learning_events, loaded_at=now_utc())
    path = wh.table_path(FACT_TABLE)
    wh.write_partitions(wh.together(facts, "batch_date"), path, "batch_date")
    first_day = facts.select(F.min("batch_date")).first()[0]
    if first_day is not None:
        # Rewriting one day reads its rows from the source facts, never from the table itself.
        wh.write_partitions(wh.together(facts.where(F.col("batch_date") == first_day), "batch_date"), path, "batch_date")
    return wh.read_facts()


def read_facts_for_run_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish the first half of the days, stage the rest under a new run, and read as that run."""
    t = Tables(spark, tables_dir)
    wh = Warehouse(spark, root or work_root(spark))
    events = t.learning_events
    days = sorted(r[0] for r in events.select(batch_day(F.col("file_name"))).distinct().collect())
    half = days[: len(days) // 2]
    ingest_delivered(wh, events, t.delivery_manifest, only_days=half)
    run_id = new_run_id()
    rest = days[len(days) // 2 :]
    land_events(wh, events.where(batch_day(F.col("file_name")).isin(rest)), now_utc(), on_date_only=True)
    stage_days(wh, run_id, rest, now_utc())
    return read_facts_for_run(wh, run_id)


def flatten_event_structs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered elements with every struct leaf as a column named by its ``_``-joined path."""
    from eventyard.operators.landing import flatten_structs

    return flatten_structs(Tables(spark, tables_dir).learning_events)


FLATTEN_EVENT_STRUCTS_SQL = """
SELECT id, common.userId AS common_userId, common.verb AS common_verb, common."object" AS common_object,
       common.product AS common_product, common."timestamp" AS common_timestamp,
       context.session_id AS context_session_id, context.device.os AS context_device_os,
       context.device.app_version AS context_device_app_version, context.locale AS context_locale,
       tags, result.score AS result_score, result.duration_ms AS result_duration_ms,
       result.response AS result_response, file_name, pos
FROM learning_events
"""

UPSERT_FACT_EVENTS_SQL = r"""
WITH checked AS (
  SELECT id, common, file_name, pos, split_part(file_name, '_', 1) AS batch_day,
         ends_with(file_name, '-resend.json') AS resend,
         CASE WHEN regexp_full_match(common."timestamp",
                   '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}')
              THEN try_cast(common."timestamp" AS TIMESTAMP) END AS time_stamp
  FROM learning_events),
loadable AS (SELECT * FROM checked WHERE id IS NOT NULL AND time_stamp IS NOT NULL
               AND substr(common."timestamp", 1, 10) = batch_day),
side AS (SELECT *, row_number() OVER (PARTITION BY resend, id, batch_day ORDER BY file_name DESC, pos DESC) AS rn
         FROM loadable),
t AS (SELECT * FROM side WHERE NOT resend AND rn = 1),
s AS (SELECT * FROM side WHERE resend AND rn = 1),
merged AS (SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.id = t.id AND s.batch_day = t.batch_day)
           UNION ALL SELECT * FROM s)
SELECT id, common.userId AS user_id, common.verb AS verb, common."object" AS object,
       common.product AS product, time_stamp, batch_day AS batch_date, resend AS from_resend
FROM merged
"""
