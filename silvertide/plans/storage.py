"""Versioned Parquet tables under a shared root.

Plain Parquet has no row-level MERGE, and overwriting a path while reading
it destroys the data. So every write of a table goes to a new version
directory ``<root>/<schema>/<table>/v000001_<run>``; a version counts once
Spark's commit has written its ``_SUCCESS`` marker. Readers take the highest
committed version, so a job that dies mid-write leaves the table as it was,
and rerunning it redoes the work. A version records the run that wrote it,
so a rerun of a run that already committed returns the stored table instead
of applying its changes twice.

The root is ``silvertide.lake.root`` if set, else a folder under the
cluster's shared ``spark.checkpoint.dir``. Only when neither is set (a local
session, as in tests) is a checkpoint folder created under the system's
temporary directory.
"""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from silvertide.operators.governance import with_comments

LAKE_ROOT_CONF = "silvertide.lake.root"
METRICS_FILE = "_metrics.json"
MANIFEST_FILE = "_manifest.json"
MARK_COLUMN = "_bronze_sync_timestamp"
PARTITION_COLUMN = "_sync_date"
# First partition column of tables that are stored batch by batch.
BATCH = "_in_batch"


def configure(spark: SparkSession) -> SparkSession:
    """Session settings the jobs rely on: UTC session clock, Parquet
    timestamps with min/max statistics, adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up locally only when none is configured.

    On a cluster a machine-local folder would not be shared by the executors,
    so a missing setting is an error there.
    """
    ckpt = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not ckpt:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set spark.checkpoint.dir or {LAKE_ROOT_CONF} to a shared folder")
        ckpt = tempfile.mkdtemp(prefix="silvertide-checkpoints-")
        spark.sparkContext.setCheckpointDir(ckpt)
        ckpt = spark.sparkContext.getCheckpointDir() or ckpt
    return ckpt.rstrip("/")


def lake_root(spark: SparkSession) -> str:
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    return root.rstrip("/") if root else f"{checkpoint_root(spark)}/silvertide-lake"


@dataclass(frozen=True)
class Version:
    number: int
    run_id: str
    path: str
    partitioned: bool = False


class Lake:
    """Versioned tables, addressed by (schema, table), case-insensitively.

    A version is either whole (``v000001_<run>``: every row) or partitioned
    (``p000002_<run>``): it holds only the partitions its run rewrote, and a
    manifest, written last, names the folder of every partition of the table,
    pointing untouched partitions at the versions that hold them. A merge that
    touches a few partitions therefore writes only those, no earlier files
    are changed, and a version still appears all at once.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or lake_root(spark)).rstrip("/")
        self._staged: list[str] = []

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "Lake":
        """A new, empty lake for one self-contained run (its own folder)."""
        return cls(spark, f"{lake_root(spark)}/runs/{safe_name(name)}-{uuid.uuid4().hex[:12]}")

    # -- file system helpers (Hadoop FileSystem of the path's scheme)
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def table_dir(self, schema: str, table: str) -> str:
        return f"{self.root}/{schema.lower()}/{table.lower()}"

    def versions(self, schema: str, table: str) -> list[Version]:
        fs, p = self._fs(self.table_dir(schema, table))
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            m = re.fullmatch(r"([vp])(\d{6})_(.*)", name)
            if not (m and st.isDirectory() and fs.exists(st.getPath().suffix("/_SUCCESS"))):
                continue
            partitioned = m.group(1) == "p"
            if partitioned and not fs.exists(st.getPath().suffix("/" + MANIFEST_FILE)):
                continue
            out.append(Version(int(m.group(2)), m.group(3), st.getPath().toString(), partitioned))
        return sorted(out, key=lambda v: v.number)

    def has_run(self, schema: str, table: str, run_id: str) -> bool:
        """True if any stored version was written by this run."""
        return any(v.run_id == safe_name(run_id) for v in self.versions(schema, table))

    def latest(self, schema: str, table: str) -> Version | None:
        vs = self.versions(schema, table)
        return vs[-1] if vs else None

    def exists(self, schema: str, table: str) -> bool:
        return self.latest(schema, table) is not None

    def read(self, schema: str, table: str) -> DataFrame | None:
        """The stored table: its latest version, or all rows of its plain folder."""
        v = self.latest(schema, table)
        if v is not None:
            return self.read_version(v)
        rows = self.rows(schema, table)
        return None if rows is None else rows.drop(*[c for c in rows.columns if c.startswith("_in_")])

    def read_version(self, version: Version, partitions: Iterable[str] | None = None) -> DataFrame:
        """A stored version; for a partitioned one, optionally only some partitions."""
        if not version.partitioned:
            return self.spark.read.parquet(version.path)
        manifest = self.manifest(version)
        table_schema = StructType.fromJson(manifest["schema"])
        parts = manifest["partitions"]
        wanted = sorted(parts) if partitions is None else sorted(set(partitions) & set(parts))
        if not wanted:
            return self.spark.createDataFrame([], table_schema)
        return self.spark.read.schema(table_schema).parquet(*[parts[d]["dir"] for d in wanted])

    def manifest(self, version: Version) -> dict:
        return json.loads(self._get_text(f"{version.path}/{MANIFEST_FILE}"))

    def partitions(self, version: Version) -> list[str]:
        return sorted(self.manifest(version)["partitions"]) if version.partitioned else []

    def _next_number(self, schema: str, table: str) -> int:
        fs, p = self._fs(self.table_dir(schema, table))
        if not fs.exists(p):
            return 1
        nums = [int(m.group(1)) for st in fs.listStatus(p)
                if (m := re.fullmatch(r"[vp](\d{6})_.*", st.getPath().getName()))]
        return max(nums, default=0) + 1

    def write(self, df: DataFrame, schema: str, table: str, run_id: str,
              description: str | None = None, comments: Mapping[str, str] | None = None,
              mark_column: str = MARK_COLUMN) -> DataFrame:
        """Store ``df`` as the next version and return it as stored.

        The write also measures the row count and the greatest value of
        ``mark_column`` (the next run's high-water mark), so later runs read
        them from the version's ``_metrics.json`` instead of scanning.
        """
        df = with_comments(df, comments or {}, description)
        path = f"{self.table_dir(schema, table)}/v{self._next_number(schema, table):06d}_{safe_name(run_id)}"
        obs = Observation(f"write-{uuid.uuid4().hex[:8]}")
        measures = [F.count(F.lit(1)).alias("rows")]
        if mark_column in df.columns:
            measures.append(F.max(F.unix_micros(mark_column)).alias("mark_micros"))
        df.observe(obs, *measures).write.mode("errorifexists").parquet(path)
        self._put_text(f"{path}/{METRICS_FILE}", json.dumps(obs.get))
        return self.spark.read.schema(df.schema).parquet(path)

    def write_partitions(self, df: DataFrame, schema: str, table: str, run_id: str, partition: Column,
                         replaced: Iterable[str] | None, base: Version | None,
                         description: str | None = None, comments: Mapping[str, str] | None = None,
                         mark_column: str = MARK_COLUMN) -> DataFrame:
        """Store a partitioned version and return the whole table as stored.

        ``df`` holds every row of the partitions in ``replaced`` (None: of the
        whole table); ``partition`` computes a row's partition. Partitions not
        replaced are taken from ``base``. A replaced partition left without
        rows drops out of the table.
        """
        df = with_comments(df, comments or {}, description)
        path = f"{self.table_dir(schema, table)}/p{self._next_number(schema, table):06d}_{safe_name(run_id)}"
        # Rebalance by partition so each partition gets few, well-sized files
        # (adaptive execution splits a large partition and merges small ones).
        (df.withColumn(PARTITION_COLUMN, partition).hint("rebalance", PARTITION_COLUMN)
         .write.partitionBy(PARTITION_COLUMN).mode("errorifexists").parquet(path))
        fs, p = self._fs(path)
        written = [st.getPath().toString() for st in fs.listStatus(p)
                   if st.isDirectory() and st.getPath().getName().startswith(PARTITION_COLUMN + "=")]
        entries = {}
        if written:
            has_mark = mark_column in df.columns
            stats = (self.spark.read.schema(df.schema).parquet(*written)
                     .withColumn("_dir", F.regexp_extract(F.input_file_name(), r"^(.*)/[^/]+$", 1))
                     .groupBy("_dir").agg(F.count(F.lit(1)).alias("rows"),
                                          (F.max(F.unix_micros(mark_column)) if has_mark
                                           else F.lit(None).cast("bigint")).alias("mark_micros")))
            by_name = {d.rsplit("/", 1)[-1]: d for d in written}
            for r in stats.collect():
                name = r["_dir"].rsplit("/", 1)[-1]
                entries[name.split("=", 1)[1]] = {"dir": by_name.get(name, r["_dir"]), "rows": r["rows"],
                                                  "mark_micros": r["mark_micros"]}
        if replaced is not None and not set(entries) <= set(replaced):
            extra = sorted(set(entries) - set(replaced))
            raise ValueError(f"rows landed in partitions that were not rewritten: {extra[:5]}")
        inherited = {}
        if base is not None and replaced is not None:
            gone = set(replaced)
            inherited = {d: e for d, e in self.manifest(base)["partitions"].items() if d not in gone}
        manifest = {"schema": json.loads(df.schema.json()), "partitions": {**inherited, **entries}}
        self._put_text(f"{path}/{MANIFEST_FILE}", json.dumps(manifest))
        return self.read_version(Version(0, run_id, path, True))

    def metrics(self, version: Version) -> dict | None:
        """Measures recorded when ``version`` was written (None if absent)."""
        if version.partitioned:
            parts = self.manifest(version)["partitions"].values()
            marks = [e["mark_micros"] for e in parts if e["mark_micros"] is not None]
            return {"rows": sum(e["rows"] for e in parts), "mark_micros": max(marks) if marks else None}
        fs, p = self._fs(f"{version.path}/{METRICS_FILE}")
        if not fs.exists(p):
            return None
        return json.loads(self._get_text(f"{version.path}/{METRICS_FILE}"))

    def _get_text(self, path: str) -> str:
        fs, p = self._fs(path)
        stream = fs.open(p)
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _put_text(self, path: str, text: str) -> None:
        fs, p = self._fs(path)
        out = fs.create(p, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    # -- plain folders of Parquet partitions, for tables that grow run by run
    def put(self, df: DataFrame, schema: str, table: str, *partitions: str, part: str = "rows") -> None:
        """Store ``df`` in the table's folder. The partitions it has rows for are
        replaced, all others stay untouched, so storing the same rows twice adds nothing."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions)
         .parquet(f"{self.table_dir(schema, table)}/{part}"))

    def rows(self, schema: str, table: str, part: str = "rows") -> DataFrame | None:
        """The folder's rows with their partition columns (named ``_in_...``), or None. Tables that
        are stored by batch have the columns of all batches, NULL where a batch lacked one."""
        path = f"{self.table_dir(schema, table)}/{part}"
        names = self._partitions(path)
        if not names:
            return None
        return self.spark.read.option("mergeSchema", str(names[0].startswith(BATCH + "="))).parquet(path)

    def partition_values(self, schema: str, table: str, part: str = "rows") -> list[str]:
        """Values of the folder's (first) partition column, sorted, from the folder names alone."""
        return [name.split("=", 1)[1] for name in self._partitions(f"{self.table_dir(schema, table)}/{part}")]

    def _partitions(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        return sorted(n for st in (fs.listStatus(p) if fs.exists(p) else ()) if "=" in (n := st.getPath().getName()))

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate result to shared storage and read it back:
        cuts lineage, survives executor loss, and gives the planner the real
        size of the data (for its size-checked broadcast decisions)."""
        path = f"{self.root}/_staging/{safe_name(name)}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        self._staged.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def discard_staged(self) -> None:
        """Remove the intermediate results this Lake object staged, once the
        results built from them are committed."""
        while self._staged:
            fs, p = self._fs(self._staged.pop())
            fs.delete(p, True)


def run_concurrently(tasks: Mapping[str, Callable[[], object]], threads: int = 8) -> dict[str, object]:
    """Run independent jobs as concurrent Spark jobs (one driver thread each)."""
    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def safe_name(text: str) -> str:
    return re.sub(r"[^A-Za-z0-9_.-]", "_", text)


def schema_name(env: str, custom_schema: str) -> str:
    """Target schema: the custom schema in prod, '<env>_<schema>' elsewhere."""
    custom_schema = custom_schema.strip()
    return custom_schema if env.lower() == "prod" else f"{env}_{custom_schema}"
