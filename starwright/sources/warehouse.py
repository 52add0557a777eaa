"""Warehouse storage: where layers live and how tables are replaced safely.

A :class:`Warehouse` is a root folder on a shared file system with one
sub-folder per layer (``bronze``, ``silver``, ``gold``) and one folder per
table below it. Spark writes every load as a new Parquet folder there and never
touches an earlier one. When its tables are complete, the load is entered in the
load audit: a small file that names each table's folder, rows, start and
duration. A table's current rows are those of its latest load, so a failed load
changes nothing, tables of one load switch together, and a result that is still
being read stays readable. Folders that no recent load names can be removed by
the storage's retention rules.

A table may also grow by parts, such as one for each extract file. A part that
is loaded again replaces itself, so loads that overlap neither lose nor double
rows.

Stored tables are published in the session catalog as views ``<layer>.<table>``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import re
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WAREHOUSE_CONF = "spark.starwright.warehouse.dir"

# Version of the storage layout, part of every warehouse root.
LAYOUT_VERSION = 4

# The loads of each warehouse that this process has read. They never change.
_LOADS: dict[str, dict[str, dict]] = {}

# Where each published name pointed last: (session, name) -> folders.
_PUBLISHED: dict[tuple[int, str], tuple[str, ...]] = {}


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


class Warehouse:
    """A warehouse rooted at ``root`` (any Hadoop-compatible URI)."""

    def __init__(self, spark: SparkSession, root: str, register: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.register = register
        ensure_checkpoint_dir(spark, _join(self.root, "_state", "checkpoints"))
        self.run_id = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

    # -- locations -------------------------------------------------------
    @classmethod
    def base_dir(cls, spark: SparkSession) -> str:
        """The configured warehouse base folder.

        ``spark.starwright.warehouse.dir`` when set, else a ``starwright``
        folder under the session's ``spark.sql.warehouse.dir``.
        """
        configured = spark.conf.get(WAREHOUSE_CONF, None)
        if configured:
            return configured.rstrip("/")
        return _join(spark.conf.get("spark.sql.warehouse.dir"), "starwright")

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str, register: bool = True, variant: str = "") -> "Warehouse":
        """The warehouse built from the extracts in ``source_dir``.

        Each source folder, and each ``variant`` of what is built from it, gets
        its own root, so they never overwrite each other's tables, ledgers or
        streaming checkpoints.
        """
        src = os.path.abspath(source_dir) if "://" not in source_dir else source_dir
        tag = hashlib.sha1(f"{src}|{variant}|layout{LAYOUT_VERSION}".encode()).hexdigest()[:10]
        name = os.path.basename(src.rstrip("/")) or "source"
        return cls(spark, _join(cls.base_dir(spark), f"{name}-{tag}"), register=register)

    def path(self, layer: str, table: str) -> str:
        return _join(self.root, layer, table)

    def state_path(self, *parts: str) -> str:
        """Folder for job state: ledgers, audits and streaming checkpoints."""
        return _join(self.root, "_state", *parts)

    # -- current contents ------------------------------------------------------
    def loads(self) -> dict[str, dict]:
        """All completed loads by name, which starts with the time: for each
        table its folder or parts, rows, start and duration."""
        seen = _LOADS.setdefault(self.root, {})
        names = sorted(self.list_names(self.state_path("loads")))
        for name in names:
            # A load that is just being entered has no line end yet.
            if name not in seen and (text := self.read_text(self.state_path("loads", name)) or "").endswith("\n"):
                seen[name] = json.loads(text)
        return {name: seen[name] for name in names if name in seen}

    def tables(self) -> dict[str, dict]:
        """What each ``<layer>.<table>`` holds now: folder, parts, schema, rows and key."""
        tables: dict[str, dict] = {}
        for load in self.loads().values():
            for name, entry in load.items():
                if "adds_to" not in entry:
                    tables[name] = entry | {"parts": entry.get("parts", {})}
                elif name in tables and tables[name]["folder"] == entry["adds_to"]:
                    tables[name]["parts"] = tables[name]["parts"] | entry["parts"]
        for entry in tables.values():
            entry["rows"] += sum(part["rows"] for part in entry["parts"].values())
            entry["folders"] = [entry["folder"], *[part["folder"] for part in entry["parts"].values()]]
        return tables

    def commit(self, changes: dict[str, dict], name: str | None = None) -> bool:
        """Enter a load, which switches the tables in ``changes`` all at once.

        Of loads with the same ``name`` only the first counts; False for the others.
        """
        name = name or f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        if not self.write_text(self.state_path("loads", f"{name}.json"), json.dumps(changes) + "\n"):
            return False
        for table in changes:
            self.publish(*table.split(".", 1))
        return True

    def key(self, layer: str, table: str) -> str | None:
        """What the stored table was built from; None if it isn't stored."""
        return self.tables().get(f"{layer}.{table}", {}).get("key")

    def exists(self, layer: str, table: str) -> bool:
        """True when a table has been stored completely at least once."""
        return f"{layer}.{table}" in self.tables()

    def _read(self, entry: dict, folders: list[str]) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(entry["schema"]))
        return self.spark.read.schema(schema).parquet(*[_join(self.root, f) for f in folders])

    def read(self, layer: str, table: str) -> DataFrame:
        """The current rows of a stored table."""
        entry = self.tables()[f"{layer}.{table}"]
        return self._read(entry, entry["folders"])

    def read_base(self, layer: str, table: str) -> DataFrame:
        """The rows of a stored table that belong to none of its parts."""
        entry = self.tables()[f"{layer}.{table}"]
        return self._read(entry, [entry["folder"]])

    def parts(self, layer: str, table: str) -> dict[str, dict]:
        """The parts of a stored table by name."""
        return self.tables().get(f"{layer}.{table}", {}).get("parts", {})

    def read_parts(self, layer: str, table: str, names: list[str]) -> DataFrame:
        """The rows of some parts, with the part's name as ``part``."""
        entry = self.tables()[f"{layer}.{table}"]
        frames = [self._read(entry, [entry["parts"][n]["folder"]]).withColumn("part", F.lit(n)) for n in names]
        return reduce(DataFrame.unionByName, frames)

    # -- writing -----------------------------------------------------------
    def write(self, df: DataFrame, layer: str, table: str, key: str = "") -> dict[str, dict]:
        """Write ``df`` as the next contents of a table without switching to
        them; returns the change for :meth:`commit`."""
        started = time.time()
        folder = _join(layer, table, f"{self.run_id}-{uuid.uuid4().hex[:8]}")
        obs = Observation(f"rows_{layer}_{table}_{uuid.uuid4().hex[:6]}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(_join(self.root, folder))
        entry = {"folder": folder, "schema": df.schema.json(), "rows": int(obs.get["rows"]), "key": key}
        return {f"{layer}.{table}": entry | self._timed(started)}

    def write_parts(self, df: DataFrame, layer: str, table: str, adds_to: str | None = None) -> dict[str, dict]:
        """Write ``df`` as parts of a stored table, one for each value of its
        column ``part``; returns the change. ``adds_to`` is the folder that the
        table has or will have, by default its present one."""
        started = time.time()
        folder = _join(layer, table, f"{self.run_id}-{uuid.uuid4().hex[:8]}")
        df.write.partitionBy("part").parquet(_join(self.root, folder))
        written = [n for n in self.list_names(_join(self.root, folder)) if n.startswith("part=")]
        parts = {}
        if written:
            schema = T.StructType([f for f in df.schema.fields if f.name != "part"] + [T.StructField("part", T.StringType())])
            rows = dict(self.spark.read.schema(schema).parquet(_join(self.root, folder)).groupBy("part").count().collect())
            parts = {unquote(n[5:]): {"folder": _join(folder, n), "rows": rows[unquote(n[5:])]} for n in written}
        adds_to = adds_to or self.tables()[f"{layer}.{table}"]["folder"]
        return {f"{layer}.{table}": {"adds_to": adds_to, "parts": parts} | self._timed(started)}

    def _timed(self, started: float) -> dict:
        at = dt.datetime.fromtimestamp(started, dt.timezone.utc).isoformat()
        return {"started_at": at, "seconds": round(time.time() - started, 3), "run_id": self.run_id}

    def replace(self, df: DataFrame, layer: str, table: str, key: str = "") -> int:
        """Replace all rows and the schema of ``layer.table`` with ``df``;
        returns the number of rows written."""
        change = self.write(df, layer, table, key)
        self.commit(change)
        return change[f"{layer}.{table}"]["rows"]

    def replace_partitions(self, df: DataFrame, layer: str, table: str, partition_col: str) -> None:
        """Overwrite only the partitions of ``partition_col`` present in
        ``df`` (an idempotent append keyed by the partition value, for
        streams; such tables are read with :meth:`read_partitions`)."""
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_col)
            .parquet(self.path(layer, table))
        )

    def read_partitions(self, layer: str, table: str, schema: T.StructType | str) -> DataFrame:
        """A table written partition by partition; ``schema`` leaves the
        partition column out. Empty if nothing was written yet."""
        if not self._exists(self.path(layer, table)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(layer, table))

    def publish(self, layer: str, table: str) -> None:
        """Make ``layer.table`` readable by name in the session catalog, as a
        view over its current contents. Fails if the catalog refuses."""
        entry = self.tables()[f"{layer}.{table}"]
        folders = tuple(_join(self.root, f) for f in entry["folders"])
        name = f"{layer}.{table}"
        if not self.register or _PUBLISHED.get((id(self.spark), name)) == folders:
            return
        columns = ", ".join(f"`{f['name']}`" for f in json.loads(entry["schema"])["fields"])
        rows = " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{f}`" for f in folders)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
        self.spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{table}` AS {rows}")
        _PUBLISHED[id(self.spark), name] = folders

    # -- audit -------------------------------------------------------------
    def load_audit(self) -> DataFrame:
        """All loads, one row per table with its own start and duration."""
        rows = []
        for load in self.loads().values():
            for name, entry in load.items():
                count = entry.get("rows", 0) + sum(part["rows"] for part in entry.get("parts", {}).values())
                rows.append((*name.split(".", 1), count, entry["started_at"], entry["seconds"], entry["run_id"]))
        schema = "layer string, table_name string, row_count bigint, started_at string, seconds double, run_id string"
        return self.spark.createDataFrame(rows, schema)

    # -- file system helpers ----------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def write_text(self, path: str, text: str) -> bool:
        """Create a small text file; False if it exists, which leaves it as
        it is (state files are only ever added, never rewritten)."""
        p, fs = self._fs(path)
        if fs.exists(p):
            return False
        try:
            out = fs.create(p, False)
        except Py4JJavaError as error:
            if "AlreadyExists" in str(error.java_exception.getClass().getName()):
                return False
            raise
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        return True

    def read_text(self, path: str) -> str | None:
        """Contents of a small text file, None if it does not exist."""
        p, fs = self._fs(path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def listing(self, folder: str) -> str:
        """Path, size and modification time of every entry directly inside
        ``folder``, or of ``folder`` itself if it is a file, as one text that
        the file system's side puts together (empty if missing)."""
        p, fs = self._fs(folder)
        if not fs.exists(p):
            return ""
        entries = self.spark.sparkContext._jvm.org.apache.commons.lang3.ArrayUtils.toString(fs.listStatus(p))
        return re.sub(r"access_time=\d+;", "", entries)

    def list_names(self, folder: str) -> list[str]:
        """Names of the entries directly inside ``folder`` (empty if
        missing), without hidden checksum files."""
        paths = re.findall(r"\{path=(.*?); isDirectory=", self.listing(folder))
        return [n for n in (p.rstrip("/").rsplit("/", 1)[-1] for p in paths) if not n.startswith(".")]

    def _delete_own(self, path: str) -> None:
        """Remove a folder this object created during the current run."""
        if self.run_id not in path:
            raise ValueError("refusing to remove a folder this run did not create")
        p, fs = self._fs(path)
        fs.delete(p, True)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """The session's checkpoint folder; ``fallback`` is set only when the
    cluster names none (as in local tests)."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir()


def run_concurrently(jobs: dict, parallel: bool = True) -> dict:
    """Run independent table writes as concurrent Spark jobs (the scheduler
    interleaves their tasks) and return their results by name. Every job
    finishes before the first failure is raised, so finished tables stay
    recorded."""
    if not parallel or len(jobs) < 2:
        return {name: job() for name, job in jobs.items()}
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
    return {name: f.result() for name, f in futures.items()}
