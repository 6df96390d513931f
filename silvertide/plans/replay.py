"""Named jobs over the landed June 2024 month.

Each function takes ``(spark, bronze_root)``, reads the landed tables under
that root, runs one job of the replay schedule below into a fresh lake
folder, and returns the resulting frame. The schedule mirrors production:
staging runs at mid-month and at month-end, daily snapshot runs at midnight,
and the first full load at 03:00 on 1 June.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silvertide import specs
from silvertide.context import CORRECTED, DELETED, SYNCED, RunContext, utc
from silvertide.functions.literals import ts_lit
from silvertide.functions.email import EMAIL_TEST_PATTERN, is_valid_email
from silvertide.functions.timestamps import normalize_timestamps
from silvertide.operators import quality
from silvertide.operators.audit import with_audit
from silvertide.operators.dedup import latest_per_key
from silvertide.operators.filters import (active, exclude_values, incremental_slice, landed_by, limit_dates,
                                          newer_than)
from silvertide.operators.governance import (masked, masked_for_roles, pii_report, tag_listing, tag_pii)
from silvertide.operators.history import (INVALIDATE, NEW_RECORD, backfill_extract_history, current)
from silvertide.plans import buckets, gold
from silvertide.plans.checks import grade_stored, rules_for
from silvertide.plans.history import backfill_snapshots, run_snapshot, tagged_source
from silvertide.plans.monitoring import freshness, load_summary, require_loaded
from silvertide.plans.refresh import AUDIT_SCHEMA, RUN_LOG, SNAPSHOTS, log_run, refresh, short_name
from silvertide.plans.erasure import erase_everywhere, forgotten
from silvertide.plans.repair import repair
from silvertide.plans.replicas import add_changes, bronze_schema, replica, sync_extracts
from silvertide.plans.staging import high_water_mark, run_staging
from silvertide.plans.storage import Lake, configure, run_concurrently, schema_name
from silvertide.sources.bronze import read_landed, select_columns, stream_landed, table_path
from silvertide.sources.cdc import changed_columns
from silvertide.sources.ingest import ALLOW_COLUMNS, ingest, initial_load as stamp_initial_load, read_operational
from silvertide.streaming.jobs import (history_batch_handler, replication_batch_handler, staging_batch_handler,
                                       stream_into)

# The replay schedule of the landed month.
FIRST_LOAD = utc(2024, 6, 1, 3)
MID_MONTH = utc(2024, 6, 15)
MONTH_END = utc(2024, 7, 1)
DAILY_RUNS = tuple(utc(2024, 6, 2) + timedelta(days=i) for i in range(30))
MID_MONTH_RUN = RunContext(MID_MONTH, "run-1")
MONTH_END_RUN = RunContext(MONTH_END, "run-2")
MONTH_END_FIRST_RUN = RunContext(MONTH_END, "run-1")
REPAIR_RUN = RunContext(MONTH_END, "repair-1")

ANALYST, COMPLIANCE, ADMIN = "ANALYST_ROLE", "COMPLIANCE_ROLE", "ADMIN_ROLE"


def _landed(spark: SparkSession, root: str, spec: specs.TableSpec) -> DataFrame:
    configure(spark)
    return read_landed(spark, root, spec)


def _two_runs(spark: SparkSession, root: str, spec: specs.TableSpec, mode: str = "parity",
              columns=(None, None), name: str | None = None) -> DataFrame:
    """Staging run at mid-month into an empty table, then at month-end."""
    bronze = _landed(spark, root, spec)
    lake = Lake.fresh(spark, name or spec.model)
    run_staging(lake, bronze, spec, MID_MONTH_RUN.with_(mode=mode), columns=columns[0])
    return run_staging(lake, bronze, spec, MONTH_END_RUN.with_(mode=mode), columns=columns[1]).table


def _first_run(spark: SparkSession, root: str, spec: specs.TableSpec, ctx: RunContext = MONTH_END_FIRST_RUN,
               lake: Lake | None = None) -> DataFrame:
    bronze = _landed(spark, root, spec)
    lake = lake or Lake.fresh(spark, spec.model)
    return run_staging(lake, bronze, spec, ctx).table


# ------------------------------------------------------------------ staging

def stg_order_headers(spark: SparkSession, root: str) -> DataFrame:
    """Order headers after the mid-month and month-end runs (bounded merge)."""
    return _two_runs(spark, root, specs.ORDER_HEADERS)


def stg_order_headers_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Order headers in corrected mode: dedup first, excluded keys deleted, key-only merge."""
    return _two_runs(spark, root, specs.ORDER_HEADERS, mode=CORRECTED, name="headers-corrected")


def stg_order_headers_dev(spark: SparkSession, root: str) -> DataFrame:
    """Development refresh of order headers: 90-day window, dev-prefixed schema."""
    return _first_run(spark, root, specs.ORDER_HEADERS, MID_MONTH_RUN.with_(env="dev"))


def stg_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines after the mid-month and month-end runs (bounded merge)."""
    return _two_runs(spark, root, specs.ORDER_LINES)


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    """Item master after the mid-month and month-end runs (key merge, tie-breaks)."""
    return _two_runs(spark, root, specs.PRODUCTS)


def stg_categories(spark: SparkSession, root: str) -> DataFrame:
    """Categories after the mid-month and month-end runs; parent links as landed."""
    return _two_runs(spark, root, specs.CATEGORIES)


def stg_city_tiers(spark: SparkSession, root: str) -> DataFrame:
    """City tiers after the two runs, keyed on (CITY, STATE) compared exactly."""
    return _two_runs(spark, root, specs.CITY_TIERS)


def stg_registration_sources(spark: SparkSession, root: str) -> DataFrame:
    """Registration sources after the two runs (key merge)."""
    return _two_runs(spark, root, specs.REGISTRATION_SOURCES)


def stg_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Support tickets after the two runs (key merge)."""
    return _two_runs(spark, root, specs.INCIDENTS)


def stg_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Interactions after the two runs (bounded merge)."""
    return _two_runs(spark, root, specs.INTERACTIONS)


def stg_surveys(spark: SparkSession, root: str) -> DataFrame:
    """Surveys after the two runs (key merge); scores kept as landed."""
    return _two_runs(spark, root, specs.SURVEYS)


def campaign_bronze(spark: SparkSession, root: str, lake: Lake) -> DataFrame:
    """Bronze campaigns from the daily extracts, kept in the lake."""
    return sync_extracts(lake, _landed(spark, root, specs.CAMPAIGN_EXTRACTS), specs.CAMPAIGNS, specs.EXTRACTED_AT)


def snapshot_diff_sync(spark: SparkSession, root: str) -> DataFrame:
    """Bronze campaigns after replaying every daily extract."""
    return campaign_bronze(spark, root, Lake.fresh(spark, "campaign-bronze"))


def stg_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Daily marketing load: Bronze from extracts, then the Silver campaigns."""
    lake = Lake.fresh(spark, specs.CAMPAIGNS.model)
    bronze = campaign_bronze(spark, root, lake)
    return run_staging(lake, bronze, specs.CAMPAIGNS, MONTH_END_FIRST_RUN).table


# ------------------------------------------------------------- merge variants

def _split_latest(spark: SparkSession, root: str, spec: specs.TableSpec) -> tuple[DataFrame, DataFrame]:
    bronze = _landed(spark, root, spec)
    target = latest_per_key(landed_by(bronze, MID_MONTH), spec.keys)
    delta = latest_per_key(newer_than(bronze, MID_MONTH), spec.keys)
    return target, delta


def _merge_in_place(spark: SparkSession, root: str, spec: specs.TableSpec) -> DataFrame:
    """The table as of mid-month, stored in buckets of its key, after merging the later versions into it."""
    target, delta = _split_latest(spark, root, spec)
    folder = Lake.fresh(spark, f"merge-{spec.name}").table_dir("bronze", spec.name)
    number = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = buckets.store(target, f"{folder}/{MID_MONTH:%Y-%m-%d}", spec.keys, number)
    return buckets.merge_into(stored, delta, f"{folder}/{MONTH_END:%Y-%m-%d}", spec.keys, number)


def merge_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Products as of mid-month, updated by the later versions (key merge)."""
    return _merge_in_place(spark, root, specs.PRODUCTS)


def merge_composite_key(spark: SparkSession, root: str) -> DataFrame:
    """City tiers as of mid-month, updated on (CITY, STATE)."""
    return _merge_in_place(spark, root, specs.CITY_TIERS)


def merge_preserve_columns(spark: SparkSession, root: str) -> DataFrame:
    t = _two_runs(spark, root, specs.REGISTRATION_SOURCES, name="preserve")
    return t.select("REGISTRATION_SOURCE_ID", "_bronze_sync_timestamp", "_silver_load_timestamp", "_dbt_run_id")


def merge_bounded_target(spark: SparkSession, root: str) -> DataFrame:
    t = _two_runs(spark, root, specs.INTERACTIONS, name="bounded")
    return t.select("INTERACTION_ID", "_bronze_sync_timestamp", "_silver_load_timestamp", "_dbt_run_id")


def merge_append_columns(spark: SparkSession, root: str) -> DataFrame:
    """Surveys model gains FEEDBACK_CATEGORY and drops FEEDBACK_TEXT between runs."""
    cols = specs.SURVEYS.business_columns
    run1 = [c for c in cols if c != "FEEDBACK_CATEGORY"]
    run2 = [c for c in cols if c != "FEEDBACK_TEXT"]
    return _two_runs(spark, root, specs.SURVEYS, columns=(run1, run2), name="append-columns")


def materialize_table(spark: SparkSession, root: str) -> DataFrame:
    """City tiers written for dev and prod; a later full refresh of prod is ignored."""
    bronze = _landed(spark, root, specs.CITY_TIERS)
    lake = Lake.fresh(spark, "materialize")
    parts = []
    for env in ("dev", "prod"):
        run_staging(lake, bronze, specs.CITY_TIERS, MID_MONTH_RUN.with_(env=env))
    run_staging(lake, bronze, specs.CITY_TIERS, MID_MONTH_RUN.with_(run_id="run-full-refresh"), full_refresh=True)
    for env in ("dev", "prod"):
        schema = schema_name(env, specs.CITY_TIERS.silver_schema)
        stored = lake.read(schema, specs.CITY_TIERS.model)
        parts.append(stored.agg(F.count("*").alias("row_count")).select(
            F.lit(env).alias("env"), F.lit(schema).alias("schema_name"),
            F.lit(specs.CITY_TIERS.model).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, parts)


# ----------------------------------------------------------------- filters

def source_scan(spark: SparkSession, root: str) -> DataFrame:
    return select_columns(_landed(spark, root, specs.ORDER_LINES), ["line_id", "order_id", SYNCED, DELETED])


def watermark_filter(spark: SparkSession, root: str) -> DataFrame:
    return newer_than(_landed(spark, root, specs.INTERACTIONS), MID_MONTH)


def lookback_filter(spark: SparkSession, root: str) -> DataFrame:
    return incremental_slice(_landed(spark, root, specs.INTERACTIONS), utc(2024, 6, 20, 12), utc(2024, 6, 22), 3)


def soft_delete_filter(spark: SparkSession, root: str) -> DataFrame:
    return active(_landed(spark, root, specs.ORDER_LINES))


def status_exclusion(spark: SparkSession, root: str) -> DataFrame:
    return exclude_values(_landed(spark, root, specs.ORDER_HEADERS), "ORDER_STATUS")


def dev_date_window(spark: SparkSession, root: str) -> DataFrame:
    return limit_dates(_landed(spark, root, specs.ORDER_HEADERS), "ORDER_DATE", "dev", MONTH_END, 90)


def normalize_timestamps_job(spark: SparkSession, root: str) -> DataFrame:
    df = _landed(spark, root, specs.ORDER_HEADERS)
    casts = list(specs.ORDER_HEADERS.casts)
    return normalize_timestamps(df, casts).select("ORDER_ID", SYNCED, *casts)


def flag_valid_emails(spark: SparkSession, root: str) -> DataFrame:
    df = _landed(spark, root, specs.CUSTOMERS)
    return df.select("CUSTOMER_ID", SYNCED, "EMAIL", is_valid_email("EMAIL").alias("is_valid_email"))


def audit_projection(spark: SparkSession, root: str) -> DataFrame:
    return with_audit(_landed(spark, root, specs.CITY_TIERS), MONTH_END_FIRST_RUN, specs.CITY_TIERS.business_columns)


def dedup_latest(spark: SparkSession, root: str) -> DataFrame:
    return latest_per_key(_landed(spark, root, specs.PRODUCTS), specs.PRODUCTS.keys)


def high_water_mark_job(spark: SparkSession, root: str) -> DataFrame:
    """Mark of each staging table after a mid-month first run.

    The greatest sync time among the latest rows per key equals the greatest
    sync time among all rows the run keeps, so the mark is one partially
    aggregated ``max`` over the filtered rows, with no deduplication shuffle.
    """
    names = ["order_headers", "order_lines", "products", "categories", "city_tiers",
             "registration_sources", "incidents", "interactions", "surveys"]
    parts = []
    for n in names:
        spec = specs.spec(n)
        kept = active(landed_by(_landed(spark, root, spec), MID_MONTH))
        if spec.status_col:
            kept = exclude_values(kept, spec.status_col)
        parts.append(high_water_mark(kept, SYNCED).select(F.lit(n).alias("table_name"), "high_water_mark"))
    return reduce(DataFrame.unionByName, parts)


# -------------------------------------------------------------- monitoring

def _landed_sync_columns(spark: SparkSession, root: str) -> dict:
    out = {}
    for spec in specs.LANDED_SPECS:
        col = specs.EXTRACTED_AT if spec is specs.CAMPAIGN_EXTRACTS else SYNCED
        out[spec.name] = (_landed(spark, root, spec), col, spec.system)
    return out


def load_verification(spark: SparkSession, root: str) -> DataFrame:
    """Row count and latest sync per landed table; raises if any is empty."""
    tables = _landed_sync_columns(spark, root)
    return require_loaded(load_summary({n: (df, col) for n, (df, col, _) in tables.items()}))


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    return freshness(_landed_sync_columns(spark, root), MONTH_END)


# ------------------------------------------------------------- change feeds

def initial_load(spark: SparkSession, root: str) -> DataFrame:
    """The campaign table as of its first extract, loaded into Bronze at 03:00 on 1 June."""
    configure(spark)
    spec = specs.CAMPAIGN_EXTRACTS
    extracts = read_operational(spark, table_path(root, spec.name), schema=spec.schema, partition_column=spec.keys[0])
    first = extracts.agg(F.min(specs.EXTRACTED_AT).alias("_first"))
    source = (extracts.join(first, F.col(specs.EXTRACTED_AT) == F.col("_first"), "left_semi")
              .drop(specs.EXTRACTED_AT).dropDuplicates())
    lake = Lake.fresh(spark, "initial-load")
    return lake.write(stamp_initial_load(source, FIRST_LOAD), "BRONZE_MARKETING", "marketing_campaigns", "initial")


def cdc_apply(spark: SparkSession, root: str) -> DataFrame:
    """Order-header Bronze as of mid-month, then the later changes applied."""
    landed = _landed(spark, root, specs.ORDER_HEADERS)
    batches = (landed_by(landed, MID_MONTH), newer_than(landed, MID_MONTH))
    return replicate_batches(Lake.fresh(spark, "cdc"), batches, specs.ORDER_HEADERS)


def cdc_changed_columns(spark: SparkSession, root: str) -> DataFrame:
    landed = _landed(spark, root, specs.ORDER_HEADERS)
    keys = list(specs.ORDER_HEADERS.keys)
    before = latest_per_key(landed_by(landed, MID_MONTH), keys)
    after = latest_per_key(landed, keys)
    cols = [c for c in specs.ORDER_HEADERS.business_columns if c not in keys]
    return changed_columns(before, after, keys, cols)


def replicate_batches(lake: Lake, batches: Iterable[DataFrame], spec: specs.TableSpec) -> DataFrame:
    """Add batches of landed changes to the table's Bronze replica; returns its rows."""
    for number, batch in enumerate(batches):
        add_changes(lake, batch, spec, f"changes-{number}")
    return replica(lake, spec)


def replicate(lake: Lake, landed: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """First load (rows landed by 03:00 on 1 June), then the change feed applied."""
    cut = F.lit("2024-06-01 03:00:00+00:00").cast("timestamp")
    return replicate_batches(lake, (landed.filter(F.col(SYNCED) <= cut), landed.filter(F.col(SYNCED) > cut)), spec)


def bronze_replication(spark: SparkSession, root: str) -> DataFrame:
    """Replicate every ERP and CRM table: first load, then the change feed.

    Returns per table the replicated rows, how many are flagged deleted, and
    the latest applied version."""
    lake = Lake.fresh(spark, "replication")
    todo = [s for s in (*specs.LANDED_SPECS, specs.BRANDS) if s.system in ("erp", "crm")]
    states = run_concurrently({s.name: (lambda s=s: replicate(lake, _landed(spark, root, s), s)) for s in todo})
    parts = [states[s.name].agg(F.count("*").alias("row_count"), F.count_if(F.col(DELETED)).alias("deleted_count"),
                                F.max(SYNCED).alias("latest_version"))
             .select(F.lit(s.name).alias("table_name"), "row_count", "deleted_count", "latest_version") for s in todo]
    return reduce(DataFrame.unionByName, parts)


# Source tables offered for ingestion, by source schema.
INGEST_SOURCES = {
    "erp": ("order_headers", "order_lines", "products", "categories", "city_tiers", "addresses"),
    "crm": ("customers", "registration_sources", "incidents", "interactions", "surveys"),
}
INGEST_ALLOW_LIST = ("ERP.ORDER_HEADERS", "erp.Order_Lines", "Crm.CUSTOMERS", "crm.surveys ", "crm.tickets")


def ingest_selected_tables(spark: SparkSession, root: str) -> DataFrame:
    sources = {}
    for schema, names in INGEST_SOURCES.items():
        for n in names:
            sources[(schema, n)] = tagged_source(_landed(spark, root, specs.spec(n)), specs.spec(n)).drop(SYNCED, DELETED)
    lake = Lake.fresh(spark, "ingest")
    return ingest(sources, INGEST_ALLOW_LIST, MONTH_END,
                  lambda s, t, df: lake.write(df, f"BRONZE_{s.upper()}", t, "initial"), ALLOW_COLUMNS)


# ------------------------------------------------------------------ history

def customer_history(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    lake = lake or Lake.fresh(spark, "snp-customers")
    return backfill_snapshots(lake, _landed(spark, root, specs.CUSTOMERS), specs.CUSTOMERS, DAILY_RUNS,
                              MONTH_END_RUN)


def address_history(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    lake = lake or Lake.fresh(spark, "snp-addresses")
    return backfill_snapshots(lake, _landed(spark, root, specs.ADDRESSES), specs.ADDRESSES, DAILY_RUNS,
                              MONTH_END_RUN)


def _checked_history(spark: SparkSession, root: str, spec: specs.TableSpec, build) -> DataFrame:
    """A history after its runs, whose checks are graded and logged."""
    lake = Lake.fresh(spark, f"{spec.name}-checked")
    stored = {short_name(spec): build(spark, root, lake)}
    graded = grade_stored(lake, stored, rules_for(stored, MONTH_END_RUN.run_date, history_only=True), MONTH_END_RUN.run_id)
    log_run(lake, stored, lake.write(graded, AUDIT_SCHEMA, f"dq_results_{SNAPSHOTS}", MONTH_END_RUN.run_id), MONTH_END_RUN)
    return stored[short_name(spec)]


def snp_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer history after daily snapshot runs from 2 June to 1 July."""
    return _checked_history(spark, root, specs.CUSTOMERS, customer_history)


def snp_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Address history after daily snapshot runs from 2 June to 1 July."""
    return _checked_history(spark, root, specs.ADDRESSES, address_history)


def scd2_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Customer history after two snapshot runs (mid-month, month-end)."""
    bronze = _landed(spark, root, specs.CUSTOMERS)
    lake = Lake.fresh(spark, "scd2-timestamp")
    run_snapshot(lake, bronze, specs.CUSTOMERS, MID_MONTH_RUN)
    return run_snapshot(lake, bronze, specs.CUSTOMERS, MONTH_END_RUN)


def scd2_delete_new_record(spark: SparkSession, root: str) -> DataFrame:
    """Campaign history, one run per daily extract, tombstones for vanished keys."""
    extracts = _landed(spark, root, specs.CAMPAIGN_EXTRACTS)
    return backfill_extract_history(extracts, specs.CAMPAIGNS.keys, specs.EXTRACTED_AT, NEW_RECORD)


def scd2_delete_invalidate(spark: SparkSession, root: str) -> DataFrame:
    """Campaign history, one run per daily extract, vanished keys only closed."""
    extracts = _landed(spark, root, specs.CAMPAIGN_EXTRACTS)
    return backfill_extract_history(extracts, specs.CAMPAIGNS.keys, specs.EXTRACTED_AT, INVALIDATE)


def current_customers(spark: SparkSession, root: str) -> DataFrame:
    return current(customer_history(spark, root))


def scd2_current_view(spark: SparkSession, root: str) -> DataFrame:
    cols = specs.CUSTOMERS.schema.fieldNames()
    return current_customers(spark, root).select(*cols, "dbt_valid_from", "dbt_is_deleted")


def scd2_surrogate_key(spark: SparkSession, root: str) -> DataFrame:
    return address_history(spark, root).select("ADDRESS_ID", "dbt_valid_from", "dbt_scd_id")


def scd2_soft_delete_history(spark: SparkSession, root: str) -> DataFrame:
    h = customer_history(spark, root)
    return h.filter(F.col(DELETED)).select("CUSTOMER_ID", "dbt_valid_from", "dbt_valid_to", "dbt_is_current",
                                           "dbt_is_deleted")


def silver_snapshots_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Both histories after mid-month and month-end snapshot runs, then their checks."""
    lake = Lake.fresh(spark, "snapshots-refresh")
    bronze = {s.name: _landed(spark, root, s) for s in specs.HISTORY_SPECS}
    for ctx in (MID_MONTH_RUN, MONTH_END_RUN):
        refresh(lake, bronze, ctx, group=SNAPSHOTS)
    parts = []
    for s in specs.HISTORY_SPECS:
        h = lake.read(s.silver_schema, s.model)
        parts.append(h.agg(F.count("*").alias("versions"), F.count_if("dbt_is_current").alias("current"),
                           F.count_distinct(*[F.col(k) for k in s.keys]).alias("keys"))
                     .select(F.lit(f"snp_{s.name}").alias("table_name"), "versions", "current", "keys"))
    return reduce(DataFrame.unionByName, parts)


# Clocks of the refreshes that end the month.
LAST_DAYS = tuple(utc(2024, 6, 28) + timedelta(days=i) for i in range(4))


def refresh_run_log(spark: SparkSession, root: str) -> DataFrame:
    """Rows, broken rules and status of every table in four daily refreshes."""
    lake = Lake.fresh(configure(spark), "run-log")
    bronze = {s.name: _landed(spark, root, s) for s in (*specs.LANDED_SPECS, specs.BRANDS) if s is not specs.CAMPAIGN_EXTRACTS}
    extracts = _landed(spark, root, specs.CAMPAIGN_EXTRACTS)
    for day in LAST_DAYS:
        bronze["campaigns"] = sync_extracts(lake, extracts.filter(F.col(specs.EXTRACTED_AT) < ts_lit(day)), specs.CAMPAIGNS, specs.EXTRACTED_AT)
        refresh(lake, bronze, RunContext(day, f"run-{day:%d}"))
    return lake.read(AUDIT_SCHEMA, RUN_LOG)


def silver_repair(spark: SparkSession, root: str) -> DataFrame:
    """Keys on which the staging tables disagree with the source after their month-end run."""
    tables = [s for s in specs.STAGING_SPECS if s not in (specs.BRANDS, specs.CAMPAIGNS)]
    landed = {s.name: _landed(spark, root, s) for s in tables}
    lake = Lake.fresh(spark, "repair")

    def load(spec: specs.TableSpec) -> None:
        for run in (MID_MONTH_RUN, MONTH_END_RUN):
            run_staging(lake, landed[spec.name], spec, run)

    run_concurrently({s.name: (lambda s=s: load(s)) for s in tables})
    return repair(lake, landed, tables, REPAIR_RUN)


# ------------------------------------------------------------- governance

def pii_tag_columns(spark: SparkSession, root: str) -> DataFrame:
    parts = [pii_report(tag_pii(_landed(spark, root, s), s.pii), s.name) for s in (specs.ADDRESSES, specs.CUSTOMERS)]
    return reduce(DataFrame.unionByName, parts)


def mask_pii_strings(spark: SparkSession, root: str) -> DataFrame:
    cols = ["EMAIL", "PHONE", "FIRST_NAME", "LAST_NAME"]
    df = _landed(spark, root, specs.CUSTOMERS)
    return masked_for_roles(df, (ANALYST, COMPLIANCE, ADMIN), cols).select("role", "CUSTOMER_ID", SYNCED, *cols)


def mask_pii_dates(spark: SparkSession, root: str) -> DataFrame:
    df = _landed(spark, root, specs.CUSTOMERS)
    return (masked_for_roles(df, (ANALYST, COMPLIANCE, ADMIN), ["DATE_OF_BIRTH"])
            .select("role", "CUSTOMER_ID", SYNCED, "DATE_OF_BIRTH"))


def masked_view(spark: SparkSession, root: str) -> DataFrame:
    """Current customers read from Gold by an analyst."""
    cols = specs.CUSTOMERS.schema.fieldNames()
    cur = current_customers(spark, root).select(*cols, "dbt_valid_from")
    return masked(cur, ANALYST, "gold")


def store_personal_tables(spark: SparkSession, root: str, lake: Lake) -> list[tuple[str, str, str, specs.TableSpec]]:
    """Bronze copies of customers and addresses with all landed rows, and both histories."""
    stored = []
    for spec, build in ((specs.CUSTOMERS, customer_history), (specs.ADDRESSES, address_history)):
        add_changes(lake, tagged_source(_landed(spark, root, spec), spec), spec, "landed")
        build(spark, root, lake)
        stored += [(spec.name, bronze_schema(spec), spec.name, spec), (short_name(spec), spec.silver_schema, spec.model, spec)]
    return stored


def erase_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of deleted customers, erased from Bronze and history."""
    lake = Lake.fresh(configure(spark), "erasure")
    stored = store_personal_tables(spark, root, lake)
    return erase_everywhere(lake, stored, forgotten(_landed(spark, root, specs.CUSTOMERS)), MONTH_END_RUN.run_id)


def pii_tag_propagation(spark: SparkSession, root: str) -> DataFrame:
    """Tags found on the written histories, read back from storage."""
    lake = Lake.fresh(spark, "tag-propagation")
    run_concurrently({"c": lambda: customer_history(spark, root, lake), "a": lambda: address_history(spark, root, lake)})
    return tag_listing({s.model: lake.read(s.silver_schema, s.model) for s in specs.HISTORY_SPECS})


# ------------------------------------------------------------------ checks

def _headers_first_run(spark: SparkSession, root: str) -> DataFrame:
    return _first_run(spark, root, specs.ORDER_HEADERS)


def orphan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.fresh(spark, "orphan-lines")
    t = run_concurrently({s.name: (lambda s=s: _first_run(spark, root, s, lake=lake))
                          for s in (specs.ORDER_LINES, specs.ORDER_HEADERS)})
    return quality.orphans(t["order_lines"], t["order_headers"], "ORDER_ID")


def orphan_order_lines_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose order never landed live; orders excluded only by status count."""
    lines = latest_per_key(_landed(spark, root, specs.ORDER_LINES), specs.ORDER_LINES.keys)
    headers = latest_per_key(_landed(spark, root, specs.ORDER_HEADERS), specs.ORDER_HEADERS.keys)
    return quality.orphans(active(lines), active(headers), "ORDER_ID", columns=["LINE_ID", "ORDER_ID"])


def _orders_and_current_customers(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    t = run_concurrently({"h": lambda: _headers_first_run(spark, root), "c": lambda: current_customers(spark, root)})
    return t["h"], t["c"]


def orphan_order_customers(spark: SparkSession, root: str) -> DataFrame:
    headers, customers = _orders_and_current_customers(spark, root)
    return quality.orphans(headers, customers, "CUSTOMER_ID", columns=["ORDER_ID", "CUSTOMER_ID"])


def orphan_order_customers_corrected(spark: SparkSession, root: str) -> DataFrame:
    headers, customers = _orders_and_current_customers(spark, root)
    live = active(customers).filter(~F.col("dbt_is_deleted"))
    return quality.orphans(headers, live, "CUSTOMER_ID", columns=["ORDER_ID", "CUSTOMER_ID"])


def dq_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.unique(stg_order_headers(spark, root), "ORDER_ID")


def dq_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.not_null(_landed(spark, root, specs.ORDER_HEADERS), "CUSTOMER_ID").select("ORDER_ID", SYNCED)


def dq_unique_combination(spark: SparkSession, root: str) -> DataFrame:
    return quality.unique_combination(_landed(spark, root, specs.CITY_TIERS), ["CITY", "STATE"])


def dq_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.accepted_values(_landed(spark, root, specs.CITY_TIERS), "TIER", [1, 2, 3])


def dq_accepted_range(spark: SparkSession, root: str) -> DataFrame:
    df = _landed(spark, root, specs.SURVEYS)
    parts = [quality.accepted_range(df, c, lo, hi).select(
        "SURVEY_ID", SYNCED, F.lit(c).alias("column_name"), F.col(c).alias("value"))
        for c, lo, hi in (("NPS_SCORE", 0, 10), ("CSAT_SCORE", 1, 5))]
    return parts[0].unionByName(parts[1])


# Expression rules on Silver order headers, by their text.
TOTAL_POSITIVE = "TOTAL_AMOUNT > 0"
ORDER_NOT_FUTURE = "ORDER_DATE <= date of as_of"


def dq_expression(spark: SparkSession, root: str) -> DataFrame:
    headers = _headers_first_run(spark, root)
    run_date = F.lit(MONTH_END.date().isoformat()).cast("timestamp_ntz")
    rules = {TOTAL_POSITIVE: F.col("TOTAL_AMOUNT") > 0, ORDER_NOT_FUTURE: F.col("ORDER_DATE") <= run_date}
    parts = [quality.expression_is_true(headers, e).select("ORDER_ID", F.lit(name).alias("rule"))
             for name, e in rules.items()]
    return parts[0].unionByName(parts[1])


def dq_regex(spark: SparkSession, root: str) -> DataFrame:
    return quality.matches_regex(current_customers(spark, root), "EMAIL", EMAIL_TEST_PATTERN).select(
        "CUSTOMER_ID", "EMAIL")


def dq_valid_email(spark: SparkSession, root: str) -> DataFrame:
    return quality.valid_email(_landed(spark, root, specs.CUSTOMERS), "EMAIL")


def dq_positive_amount(spark: SparkSession, root: str) -> DataFrame:
    return quality.positive_amount(_landed(spark, root, specs.ORDER_HEADERS), "TOTAL_AMOUNT")


# Expected landed types of order-header columns.
ORDER_HEADER_TYPES = {"ORDER_ID": "BIGINT", "TOTAL_AMOUNT": "DECIMAL(18,2)", "ORDER_DATE": "TIMESTAMP_NTZ",
                      SYNCED: "TIMESTAMP"}


def dq_column_type(spark: SparkSession, root: str) -> DataFrame:
    return quality.column_type(_landed(spark, root, specs.ORDER_HEADERS), ORDER_HEADER_TYPES)


# -------------------------------------------------------------------- gold

def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per current customer from month-end Silver tables."""
    headers, customers = _orders_and_current_customers(spark, root)
    return gold.lifetime_value(headers, customers)


def campaign_acquisition_cost(spark: SparkSession, root: str) -> DataFrame:
    """Spend per acquired customer per campaign from month-end Silver tables."""
    t = run_concurrently({"c": lambda: stg_campaigns(spark, root),
                          "r": lambda: _first_run(spark, root, specs.REGISTRATION_SOURCES)})
    return gold.acquisition_cost(t["c"], t["r"])


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly repeat-order retention by first-order month, from month-end Silver orders."""
    return gold.cohort_retention(_headers_first_run(spark, root))


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Line revenue per month and category from month-end Silver lines, products and categories."""
    lake = Lake.fresh(spark, "revenue-by-category")
    t = run_concurrently({s.name: (lambda s=s: _first_run(spark, root, s, lake=lake))
                          for s in (specs.ORDER_LINES, specs.PRODUCTS, specs.CATEGORIES)})
    return gold.revenue_by_category(t["order_lines"], t["products"], t["categories"])


def nps_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Net promoter score per month from the month-end Silver surveys."""
    return gold.nps_by_month(_first_run(spark, root, specs.SURVEYS))


# --------------------------------------------------------------- streaming

def stream_staging_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Silver interactions maintained by a stream over the landed rows."""
    configure(spark)
    lake = Lake.fresh(spark, "stream-interactions")
    spec = specs.INTERACTIONS
    stream = stream_landed(spark, root, spec)
    stream_into(lake, stream, staging_batch_handler(lake, spec), f"{lake.root}/_checkpoints/{spec.name}")
    return lake.read(spec.silver_schema, spec.model)


def stream_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Customer history extended by a stream; returns its current versions."""
    configure(spark)
    lake = Lake.fresh(spark, "stream-customers")
    spec = specs.CUSTOMERS
    stream = stream_landed(spark, root, spec)
    stream_into(lake, stream, history_batch_handler(lake, spec), f"{lake.root}/_checkpoints/{spec.name}")
    h = lake.read(spec.silver_schema, spec.model)
    return current(h).select(*spec.schema.fieldNames(), "dbt_valid_from", "dbt_valid_to", "dbt_is_current",
                             "dbt_is_deleted")


def stream_cdc_apply(spark: SparkSession, root: str) -> DataFrame:
    """Current-state order-header Bronze maintained by a stream of changes."""
    configure(spark)
    lake = Lake.fresh(spark, "stream-cdc")
    spec = specs.ORDER_HEADERS
    stream = stream_landed(spark, root, spec)
    stream_into(lake, stream, replication_batch_handler(lake, spec), f"{lake.root}/_checkpoints/{spec.name}")
    return replica(lake, spec)
