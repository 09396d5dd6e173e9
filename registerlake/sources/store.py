"""A folder of Parquet tables with safe replacement, idempotent appends and upsert.

Layout under the store root:

- ``<table>/v<version>/`` – one complete version of a replaced table. A new
  version is written next to the old one and becomes current only once
  Spark's job commit has written its ``_SUCCESS`` marker, so a reader never
  sees a half-written table and a table can be rebuilt from itself.
- ``<table>/buckets/<version>/_bucket=<n>/`` – rows of a bucketed table whose
  company falls into bucket ``n``. Its ``v<version>`` folder only holds a
  manifest (``_buckets.json``) that names the current folder of each bucket, so
  a batch writes the buckets of its own companies and leaves all others alone.
- ``<table>/batches/batch_id=<id>/version=<version>/`` – appended tables
  (raw). A batch that is written again gets a new version, which replaces the
  earlier one as soon as it is committed. A version ending in ``-all`` replaces
  every batch written before it. Rows are partitioned by load month for
  pruning, and the columns stand in ``_schema.json``, so a batch without any
  row can be read too.
- ``<table>/docs/`` – the table's description (one row).

Replaced versions stay on disk until their owner removes them; a store never
deletes what an earlier run wrote. Columns whose names start with ``__`` are
kept for later refreshes and left out when a table is read.

Paths go through Hadoop's file-system API, so the store works on any
cluster file system as well as on a local folder.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from registerlake.session import WHOLE_VARIANTS


class SchemaMismatch(ValueError):
    """An incremental write whose columns differ from the stored table."""


class DuplicateKeys(ValueError):
    """An upsert source that holds a key more than once."""


#: Deliveries of a new store's first load for each bucket of its tables, and the most buckets.
DELIVERIES_PER_BUCKET = 250_000
MAX_BUCKETS = 4096

#: Ending of a batch version that replaces every earlier batch of its table.
REPLACES_ALL = "-all"


def schema_signature(schema: StructType) -> list[tuple[str, str]]:
    """Column names and types, ignoring nullability, metadata and ``__`` columns."""
    return [(f.name, f.dataType.simpleString()) for f in schema.fields if not f.name.startswith("__")]


def schema_guard(df: DataFrame, target_schema: StructType | None) -> None:
    """Refuse a write whose columns were added, dropped or retyped."""
    if target_schema is None:
        return
    have, want = schema_signature(df.schema), schema_signature(target_schema)
    if have != want:
        added = sorted(set(have) - set(want))
        missing = sorted(set(want) - set(have))
        raise SchemaMismatch(f"columns differ from the stored table: new {added}, missing {missing}")


def merge_upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
                 preserve: Sequence[str] = ()) -> DataFrame:
    """Update matching rows, insert the rest, delete nothing.

    Rows match on equal keys; a NULL key never matches, so a NULL-key source
    row is added beside a NULL-key target row. On update every column comes
    from the source, NULLs included, except ``preserve`` columns, which keep
    the target's value. A source with a repeated non-null key is refused
    (``DuplicateKeys``) before anything is written. The result is a lazy
    DataFrame; the caller writes it as a new table version.
    """
    keys = list(keys)
    all_keys_present = F.lit(True)
    for k in keys:
        all_keys_present = all_keys_present & F.col(k).isNotNull()
    dup = source.where(all_keys_present).groupBy(*keys).count().where(F.col("count") > 1).limit(1)
    if dup.count() > 0:
        raise DuplicateKeys(f"source holds a key of {keys} more than once")
    if target is None:
        return source
    cols = source.columns
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in cols], F.lit(True).alias("_in_s"))
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in cols], F.lit(True).alias("_in_t"))
    cond = None
    for k in keys:
        e = s[f"_s_{k}"] == t[f"_t_{k}"]
        cond = e if cond is None else cond & e
    joined = s.join(t, on=cond, how="full_outer")
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    out = []
    for c in cols:
        if c in preserve:
            value = F.when(in_s & in_t, F.col(f"_t_{c}")).when(in_s, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}"))
        else:
            value = F.when(in_s, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}"))
        out.append(value.alias(c))
    return joined.select(*out)


def with_descriptions(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Attach column descriptions as schema metadata, which Parquet keeps."""
    for name, text in columns.items():
        if name in df.columns:
            df = df.withMetadata(name, {"comment": text})
    return df


class TableStore:
    """Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        """``buckets`` is the number of buckets of a new store, by default chosen at its first load."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._wanted_buckets = buckets
        self._planned_buckets: int | None = None
        # This instance is the store's only writer, so locations and schemas
        # are remembered after the first lookup and updated on every write
        # instead of listing folders again.
        self._current: dict[str, str | None] = {}
        self._batches: dict[str, dict[str, str]] = {}
        self._schemas: dict[str, StructType | None] = {}
        self._manifests: dict[str, dict | None] = {}
        self._descriptions: dict[str, str] = {}
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def look_again(self) -> None:
        """Forget remembered locations, so that what another writer has stored since is seen."""
        for known in (self._current, self._batches, self._schemas, self._manifests, self._descriptions):
            known.clear()

    # -- file system helpers ---------------------------------------------

    def _fs(self, path: str):
        return self._Path(path).getFileSystem(self._conf)

    def _exists(self, path: str) -> bool:
        return self._fs(path).exists(self._Path(path))

    def _list(self, path: str) -> list[str]:
        if not self._exists(path):
            return []
        return [s.getPath().getName() for s in self._fs(path).listStatus(self._Path(path))]

    def _write_text(self, path: str, text: str) -> None:
        out = self._fs(path).create(self._Path(path), False)
        out.write(bytearray(text.encode()))
        out.close()

    def _read_text(self, path: str) -> str:
        file = self._fs(path).open(self._Path(path))
        text = bytes(file.readAllBytes()).decode()
        file.close()
        return text

    def lasting_id(self, folder: str) -> str:
        """A random id kept in ``folder``, made on first use.

        It tells a stream's batches from those of any other stream, also
        when a new stream starts at the place of an earlier one.
        """
        path = f"{folder}/_store_writer"
        if not self._exists(path):
            self._write_text(path, uuid.uuid4().hex[:12])
        return self._read_text(path)

    @staticmethod
    def _next_version(latest: str | None) -> str:
        """A version name that sorts after ``latest``, even when clocks disagree."""
        version = f"v{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}"
        return version if latest is None or latest < version else latest.removesuffix(REPLACES_ALL) + "1"

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # -- replaced tables --------------------------------------------------

    def _latest_version(self, table: str) -> str | None:
        """Name of the newest version folder with a commit marker."""
        base = self.path(table)
        for name in sorted((n for n in self._list(base) if n.startswith("v")), reverse=True):
            if self._exists(f"{base}/{name}/_SUCCESS"):
                return name
        return None

    def current_path(self, table: str) -> str | None:
        """Folder of a replaced table's current version."""
        if table not in self._current:
            latest = self._latest_version(table)
            self._current[table] = f"{self.path(table)}/{latest}" if latest else None
        return self._current[table]

    def exists(self, table: str) -> bool:
        return bool(self.batches(table)) or self.current_path(table) is not None

    def read(self, table: str, internal: bool = False, buckets: Sequence[int] | None = None) -> DataFrame | None:
        """The current content of a table, or None when it was never written.

        ``internal`` includes the ``__`` columns. ``buckets`` limits a bucketed
        table to the files of these buckets.
        """
        batches = self.batches(table)
        if batches:
            return self._read_batches(table, list(batches.values()))
        path = self.current_path(table)
        if path is None:
            return None
        manifest = self.manifest(table)
        if manifest:
            folders = [folder for n, folder in manifest["folders"].items() if buckets is None or int(n) in buckets]
            reader = self.spark.read.schema(StructType.fromJson(manifest["schema"]))
            df = reader.parquet(*folders) if folders else reader.parquet(manifest["latest"]).where("false").drop("_bucket")
        else:
            known = self._schemas.get(table)
            df = (self.spark.read.schema(known) if known else self.spark.read).parquet(path)
            self._schemas[table] = df.schema
        return df if internal else df.drop(*[c for c in df.columns if c.startswith("__")])

    def schema(self, table: str) -> StructType | None:
        df = self.read(table)
        return None if df is None else df.schema

    def write(self, table: str, df: DataFrame, partition_by: Sequence[str] = (),
              guard: bool = False, description: str | None = None) -> str:
        """Store ``df`` as the table's new current version.

        With ``guard`` the write is refused when the columns differ from the
        current version. The previous version stays readable until the new
        one is committed.
        """
        if guard:
            schema_guard(df, self.schema(table))
        current = self.current_path(table)
        path = f"{self.path(table)}/{self._next_version(current and current.rsplit('/', 1)[1])}"
        writer = df.write.mode("errorifexists").options(**WHOLE_VARIANTS)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._current[table] = path
        # Partition columns move to the end, so only an unpartitioned table reads back as written.
        self._schemas[table] = None if partition_by else df.schema
        if description is not None:
            self.describe(table, description)
        return path

    # -- bucketed tables --------------------------------------------------

    def plan_buckets(self, deliveries: int) -> None:
        """Fix the number of buckets of a new store by the size of its first load.

        The number holds for all tables and for the life of the store, so a store
        that starts small and is to grow large is created with ``buckets``.
        """
        path = f"{self.root}/_bucket_count"
        if not self._exists(path):
            wanted = self._wanted_buckets or min(MAX_BUCKETS, 1 + deliveries // DELIVERIES_PER_BUCKET)
            self._write_text(path, str(wanted))
        self._planned_buckets = int(self._read_text(path))

    @property
    def bucket_count(self) -> int:
        if self._planned_buckets is None:
            self.plan_buckets(0)
        return self._planned_buckets

    def bucket_of(self, company: str) -> Column:
        """Bucket number of a company key; companies without one share a bucket."""
        return F.pmod(F.xxhash64(company), F.lit(self.bucket_count)).cast("int")

    def buckets_in(self, df: DataFrame, company: str) -> list[int]:
        """Numbers of the buckets that the companies of ``df`` fall into."""
        return sorted(row[0] for row in df.select(self.bucket_of(company)).distinct().collect())

    def manifest(self, table: str) -> dict | None:
        """Where the buckets of a table's current version lie; None if it is not bucketed."""
        path = self.current_path(table)
        if path not in self._manifests:
            file = f"{path}/_buckets.json"
            self._manifests[path] = json.loads(self._read_text(file)) if path and self._exists(file) else None
        return self._manifests[path]

    def write_buckets(self, table: str, df: DataFrame, only: Sequence[int] | None = None, note: str = "",
                      description: str | None = None) -> None:
        """Store ``df`` as the content of the buckets ``only`` (default: of the whole table).

        The bucket follows from ``company_uid``, or is given as a column
        ``_bucket``. The files of other buckets stay as they are. The new
        manifest, which also keeps ``note``, makes the change current as a
        whole; a write that replaces some buckets is refused when its columns
        differ from the table's.
        """
        old = self.manifest(table) if only is not None else None
        content = df.drop("_bucket")
        if old:
            schema_guard(content, StructType.fromJson(old["schema"]))
        current = self.current_path(table)
        version = self._next_version(current and current.rsplit("/", 1)[1])
        folder = f"{self.path(table)}/buckets/{version}"
        if "_bucket" not in df.columns:
            df = df.withColumn("_bucket", self.bucket_of("company_uid"))
        if self.bucket_count > 1:
            df = df.hint("rebalance", "_bucket")
        df.write.options(**WHOLE_VARIANTS).partitionBy("_bucket").parquet(folder)
        folders = {n: path for n, path in old["folders"].items() if int(n) not in only} if old else {}
        folders |= {name.removeprefix("_bucket="): f"{folder}/{name}" for name in self._list(folder)
                    if name.startswith("_bucket=")}
        manifest = {"schema": content.schema.jsonValue(), "folders": folders, "latest": folder, "note": note}
        path = f"{self.path(table)}/{version}"
        self._write_text(f"{path}/_buckets.json", json.dumps(manifest))
        self._write_text(f"{path}/_SUCCESS", "")
        self._manifests[path] = manifest
        self._current[table] = path
        if description is not None:
            self.describe(table, description)

    # -- appended tables --------------------------------------------------

    def batches(self, table: str) -> dict[str, str]:
        """Folder of the current version of each committed batch, by batch id."""
        if table not in self._batches:
            base = f"{self.path(table)}/batches"
            found = sorted((version, batch.removeprefix("batch_id="), path)
                           for batch in self._list(base) if batch.startswith("batch_id=")
                           for version, path in self._batch_versions(f"{base}/{batch}"))
            current: dict[str, str] = {}
            for version, batch_id, path in found:
                if version.endswith(REPLACES_ALL):
                    current.clear()
                current[batch_id] = path
            self._batches[table] = current
        return self._batches[table]

    def _batch_versions(self, folder: str) -> list[tuple[str, str]]:
        """(version, path) of every committed version of one batch."""
        return [(name.removeprefix("version="), f"{folder}/{name}") for name in self._list(folder)
                if self._exists(f"{folder}/{name}/_SUCCESS")]

    def _read_batches(self, table: str, paths: Sequence[str]) -> DataFrame:
        base = f"{self.path(table)}/batches"
        schema = StructType.fromJson(json.loads(self._read_text(f"{max(paths, key=_version)}/_schema.json")))
        stored = StructType(schema.fields).add("_load_month", "date")
        return self.spark.read.schema(stored).option("basePath", base).parquet(*paths).select(*schema.names)

    def append_batch(self, table: str, df: DataFrame, batch_id: str, load_col: str,
                     guard: bool = True, replace_all: bool = False) -> str:
        """Write one batch of an appended table; written again, it replaces its earlier rows.

        Readers see the new rows once all of them are committed, and the
        batch's earlier rows until then. With ``replace_all`` the batch
        replaces the table's whole content. Rows are partitioned by the load
        month of ``load_col`` (the first day of the month), which keeps the
        folder count bounded over years of history while load-time filters
        still prune. A rebalance on the month before the write keeps each
        month's rows in few files, while adaptive execution still splits an
        unusually large month.
        """
        if guard:
            schema_guard(df, self.schema(table))
        batches = self.batches(table)
        version = self._next_version(max(map(_version, batches.values()), default=None))
        path = f"{self.path(table)}/batches/batch_id={batch_id}/version={version}{REPLACES_ALL * replace_all}"
        self._write_text(f"{path}/_schema.json", df.schema.json())
        dated = df.withColumn("_load_month", F.trunc(F.col(load_col), "month"))
        dated.hint("rebalance", "_load_month").write.mode("append").options(**WHOLE_VARIANTS) \
            .partitionBy("_load_month").parquet(path)
        if replace_all:
            batches.clear()
        batches[batch_id] = path
        return path

    def read_batch(self, table: str, batch_id: str, replaced: bool = False) -> DataFrame:
        """Rows of one batch; with ``replaced`` those of all its committed versions."""
        if not replaced:
            return self._read_batches(table, [self.batches(table)[batch_id]])
        versions = self._batch_versions(f"{self.path(table)}/batches/batch_id={batch_id}")
        return self._read_batches(table, [path for _, path in versions])

    # -- batch log --------------------------------------------------------

    def mark_started(self, batch_id: str) -> None:
        """Record that a batch has begun changing the store (a marker folder)."""
        path = f"{self.root}/_batch_log/{batch_id}"
        self._fs(path).mkdirs(self._Path(path))

    def was_started(self, batch_id: str) -> bool:
        """Whether a batch ever began changing the store (so this is a replay)."""
        return self._exists(f"{self.root}/_batch_log/{batch_id}")

    def read_started(self, table: str) -> DataFrame:
        """Rows of an appended table's batches that have begun changing the store."""
        started = self._list(f"{self.root}/_batch_log")
        batches = self.batches(table).copy()
        return self._read_batches(table, [path for batch_id, path in batches.items() if batch_id in started])

    # -- descriptions -----------------------------------------------------

    def describe(self, table: str, text: str) -> None:
        """Store the table's description beside it; a changed one replaces the earlier."""
        known = self._descriptions.get(table) or self._stored_description(table)
        if known != text:
            earlier = [n for n in self._list(f"{self.path(table)}/docs") if n.startswith("v")]
            version = self._next_version(max(earlier, default=None))
            self._write_text(f"{self.path(table)}/docs/{version}", text)
        self._descriptions[table] = text

    def _stored_description(self, table: str) -> str | None:
        folder = f"{self.path(table)}/docs"
        latest = max((n for n in self._list(folder) if n.startswith("v")), default=None)
        return latest and self._read_text(f"{folder}/{latest}")

    def description(self, table: str) -> DataFrame | None:
        """One row (table_name, description), or None for a table without description."""
        text = self._stored_description(table)
        if text is None:
            return None
        return self.spark.createDataFrame([(table, text)], "table_name string, description string")


def _version(path: str) -> str:
    return path.rsplit("version=", 1)[1]


def new_store_root(spark: SparkSession, label: str) -> str:
    """A fresh folder for a store under the session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` names shared storage, so every
    executor and a restarted driver see the same files.
    """
    from registerlake.session import ensure_checkpoint_dir

    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{label}-{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"
