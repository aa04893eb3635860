"""Typed tables from raw extracts, and the full warehouse refresh.

`LoadedTables` derives each typed table lazily from the raw extracts under the load rules
in quarantine mode: bad rows are set aside, the first valid row per key wins, and children
are checked against the accepted rows of their parents, so rejections cascade. Nothing is
written; reports built on it are single Spark plans that Catalyst prunes and optimizes end
to end.

`refresh` is the production job: it rebuilds the nine typed tables parents-first (tables
whose parents are all written load side by side), writes every row once with what the row and
foreign-key checks say, then writes the typed table and the quarantine table straight from
that, and reports loaded and rejected counts per table. In abort mode a table with any rejected row is
written empty and its children are checked against what was actually written.
"""

from __future__ import annotations

import hashlib
import logging
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velomart.operators import quality as Q
from velomart.schema import LOAD_ORDER, SPARK_TYPE, TableSpec, spec
from velomart.session import newest_number, next_number, path_exists, scratch_path, shared_dir
from velomart.sources.raw import ROW, RawTables

LOG = logging.getLogger(__name__)

#: Keys that an executor can hold beside its work, at about 100 bytes each.
KEYS_AT_HAND = 2_000_000

QUARANTINE = "quarantine"
ABORT = "abort"


def typed_schema(s: TableSpec) -> T.StructType:
    return T.StructType(
        [T.StructField(c.name, T._parse_datatype_string(SPARK_TYPE[c.kind])) for c in s.columns]
    )


def empty_typed(spark: SparkSession, s: TableSpec) -> DataFrame:
    return spark.createDataFrame([], typed_schema(s))


class LoadedTables:
    """Typed tables derived lazily from the raw extracts in `raw_dir`.

    Index by typed name (`tables["orders"]`) for accepted rows; `checked`, `valid` and
    `rejected` give the rows behind them. A missing extract gives an empty table.
    """

    def __init__(self, spark: SparkSession, raw_dir: str):
        self.spark = spark
        self.raw = RawTables(spark, raw_dir)
        self._checked: dict[str, DataFrame] = {}
        self._accepted: dict[str, DataFrame] = {}

    def exists(self, name: str) -> bool:
        return self.raw.exists(spec(name).source)

    def checked(self, name: str) -> DataFrame:
        s = spec(name)
        if s.name not in self._checked:
            parents = {fk.parent: self.table(fk.parent) for fk in s.foreign_keys}
            self._checked[s.name] = Q.check_rows(s, self.raw.table(s.source), parents)
        return self._checked[s.name]

    def table(self, name: str) -> DataFrame:
        s = spec(name)
        if s.name not in self._accepted:
            if not self.exists(s.name):
                self._accepted[s.name] = empty_typed(self.spark, s)
            else:
                checked = self.checked(s.name)
                self._accepted[s.name] = Q.accepted_rows(s, checked, Q.repeated_keys(s, checked))
        return self._accepted[s.name]

    __getitem__ = table

    def valid(self, name: str) -> DataFrame:
        return Q.valid_rows(spec(name), self.checked(name))

    def rejected(self, name: str) -> DataFrame:
        s, checked = spec(name), self.checked(name)
        return Q.rejected_rows(s, checked, Q.repeated_keys(s, checked))


class Warehouse:
    """Typed tables written by `refresh` under `target`, read back.

    Offers the same interface as `LoadedTables`: accepted rows by table name, the checked,
    valid and rejected rows behind them, and the raw extracts. It shows the state that was current
    when it was made, whatever updates follow. `roots` names the folder of each table that does
    not lie in `target` itself.
    """

    def __init__(self, spark: SparkSession, target: str, raw_dir: str | None = None, roots: dict[str, str] | None = None):
        self.spark = spark
        self.target = target
        if roots is None:
            updated = (newest_number(spark, f"{target}/states") or 0) > 0
            roots = {name: root for name, (root, _) in state_of(spark, target).items()} if updated else {}
        self.roots = roots
        self.raw = RawTables(spark, raw_dir) if raw_dir else None

    def exists(self, name: str) -> bool:
        return self.raw.exists(spec(name).source) if self.raw else True

    def _root(self, name: str) -> str:
        return self.roots.get(spec(name).name, self.target)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self._root(name), spec(name).name))

    __getitem__ = table

    def checked(self, name: str) -> DataFrame:
        return self.spark.read.parquet(checked_path(self._root(name), spec(name).name)).drop(Q.WAS_VALID)

    def valid(self, name: str) -> DataFrame:
        return Q.valid_rows(spec(name), self.checked(name))

    def rejected(self, name: str) -> DataFrame:
        return self.spark.read.parquet(quarantine_path(self._root(name), spec(name).name))

    def repeated(self, name: str) -> DataFrame:
        """Keys that several valid rows hold, each with the stored position of its first row."""
        return keys_at(self.spark, repeated_path(self._root(name), spec(name).name))


def table_path(target: str, name: str) -> str:
    return f"{target}/tables/{name}"


def quarantine_path(target: str, name: str) -> str:
    return f"{target}/quarantine/{name}"


def checked_path(target: str, name: str) -> str:
    return f"{target}/checked/{name}"


def repeated_path(target: str, name: str) -> str:
    return f"{target}/repeated/{name}"


def lost_path(target: str, name: str) -> str:
    return f"{target}/lost/{name}"


STATE_SCHEMA = "table_name string, root string, extract string"


def state_of(spark: SparkSession, target: str) -> dict[str, tuple[str, str]]:
    """Per table of the warehouse the folder it lies in and the digest of the extract it was loaded from."""
    newest = newest_number(spark, f"{target}/states")
    if newest is None:
        return {}
    rows = spark.read.schema(STATE_SCHEMA).json(f"{target}/states/{newest}").collect()
    return {r["table_name"]: (r["root"], r["extract"]) for r in rows}


def publish(spark: SparkSession, target: str, state: dict[str, tuple[str, str]]) -> None:
    """Make `state` the current one for all who open the warehouse from now on."""
    rows = [(name, root, extract) for name, (root, extract) in state.items()]
    number = next_number(spark, f"{target}/states")
    spark.createDataFrame(rows, STATE_SCHEMA).coalesce(1).write.json(f"{target}/states/{number}")


@dataclass
class LoadResult:
    table_name: str
    status: str
    loaded: int
    rejected: int


RESULT_SCHEMA = "table_name string, status string, loaded bigint, rejected bigint"


def load_table(
    spark: SparkSession,
    raw: RawTables,
    s: TableSpec,
    target: str,
    mode: str = QUARANTINE,
    parents: Warehouse | None = None,
) -> LoadResult:
    """Check one raw extract against its parents and write it under `target`.

    The parents are those already written there, unless `parents` holds them.

    The rows are written once with the outcome of the row and foreign-key checks, which cuts
    the lineage. The keys that several of them hold, the quarantine table and the typed table
    each come from one pass over that copy.
    """
    if not raw.exists(s.source):
        return _write_empty(spark, s, target, "skipped")
    try:
        return _load_existing(spark, raw, s, target, mode, parents)
    except Q.UnknownColumnError:
        return _write_empty(spark, s, target, "failed", raw.table(s.source).count())
    except (PySparkException, Py4JJavaError):
        LOG.exception("the extract of %s could not be loaded", s.name)
        return _write_empty(spark, s, target, "failed")


def _write_empty(spark: SparkSession, s: TableSpec, target: str, status: str, rejected: int = 0) -> LoadResult:
    """Leave the table empty, so that later tables can still load."""
    empty_typed(spark, s).write.mode("overwrite").parquet(table_path(target, s.name))
    _empty_quarantine(spark, s).write.mode("overwrite").parquet(quarantine_path(target, s.name))
    checked = _empty_checked(spark, s)
    checked.write.mode("overwrite").parquet(checked_path(target, s.name))
    Q.repeated_keys(s, checked).write.mode("overwrite").parquet(repeated_path(target, s.name))
    return LoadResult(s.name, status, 0, rejected)


def _load_existing(spark: SparkSession, raw: RawTables, s: TableSpec, target: str, mode: str, parents: Warehouse | None) -> LoadResult:
    written = Warehouse(spark, target, roots={})
    accepted = {fk.parent: (parents or written).table(fk.parent) for fk in s.foreign_keys}
    extract, lost = raw.table(s.source), None
    if s.foreign_keys:
        lost = written_keys(Q.lost_references(s, extract, accepted), lost_path(target, s.name))
    Q.check_rows(s, extract, accepted, lost).write.mode("overwrite").parquet(checked_path(target, s.name))
    return write_judged(spark, s, written.checked(s.name), target, mode)


def write_judged(spark: SparkSession, s: TableSpec, checked: DataFrame, target: str, mode: str = QUARANTINE) -> LoadResult:
    """Write the keys that several checked rows hold, the quarantine table and the typed table."""
    repeated = written_keys(Q.repeated_keys(s, checked), repeated_path(target, s.name))
    bad = _write_counted(Q.rejected_rows(s, checked, repeated), quarantine_path(target, s.name))
    if mode == ABORT and bad > 0:
        empty_typed(spark, s).write.mode("overwrite").parquet(table_path(target, s.name))
        return LoadResult(s.name, "aborted", 0, bad)
    ok = _write_counted(Q.accepted_rows(s, checked, repeated), table_path(target, s.name))
    return LoadResult(s.name, "loaded", ok, bad)


def written_keys(keys: DataFrame, path: str) -> DataFrame:
    """Write keys that few rows have, and read them back for joins with all rows.

    Up to KEYS_AT_HAND of them are sent to the rows, so that those need no shuffle.
    """
    keys.write.mode("overwrite").parquet(path)
    return keys_at(keys.sparkSession, path)


def keys_at(spark: SparkSession, path: str) -> DataFrame:
    """Read keys that `written_keys` wrote."""
    return at_hand(spark.read.parquet(path))


def at_hand(keys: DataFrame) -> DataFrame:
    """The keys, to be sent to the rows that they are joined with unless there are too many."""
    return F.broadcast(keys) if keys.count() <= KEYS_AT_HAND else keys


def _write_counted(rows: DataFrame, path: str) -> int:
    """Write the rows and return how many there were."""
    seen = Observation()
    rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(seen.get["rows"])


def _empty_quarantine(spark: SparkSession, s: TableSpec) -> DataFrame:
    fields = [T.StructField(ROW, T.LongType())]
    fields += [T.StructField(c.name, T.StringType()) for c in s.columns]
    fields += [T.StructField(Q.WINNER, T.LongType()), T.StructField("reasons", T.ArrayType(T.StringType()))]
    return spark.createDataFrame([], T.StructType(fields))


def _empty_checked(spark: SparkSession, s: TableSpec) -> DataFrame:
    fields = [T.StructField(ROW, T.LongType())]
    fields += [T.StructField(c.name, T.StringType()) for c in s.columns]
    fields += [T.StructField(Q.typed_name(f.name), f.dataType) for f in typed_schema(s).fields]
    fields += [T.StructField(Q.CODES, T.ArrayType(T.StringType()))]
    return spark.createDataFrame([], T.StructType(fields))


def ancestors(name: str) -> set[str]:
    """The table and every table it references, directly or through its parents."""
    out = {spec(name).name}
    for fk in spec(name).foreign_keys:
        out |= ancestors(fk.parent)
    return out


def refresh(
    spark: SparkSession,
    raw_dir: str,
    target: str,
    mode: str = QUARANTINE,
    upto: str | None = None,
) -> DataFrame:
    """Rebuild the typed tables under `target` from the extracts in `raw_dir`, parents first.

    `upto` stops after the named table (its parents are loaded first). Returns one row per
    table loaded: table_name, status ('loaded', 'skipped' for a missing extract, 'aborted'
    in abort mode, 'failed' for an extract that is unreadable or has an unknown column), loaded, rejected.
    """
    if mode not in (QUARANTINE, ABORT):
        raise ValueError(f"unknown mode {mode!r}")
    raw = RawTables(spark, raw_dir)
    needed = ancestors(upto) if upto else {s.name for s in LOAD_ORDER}
    done: dict[str, LoadResult] = {}
    for level in load_levels():
        todo = [s for s in level if s.name in needed]
        # Tables of one level reference only tables of earlier levels, which are written
        # by now, so they load side by side as concurrent Spark jobs.
        with ThreadPoolExecutor(max_workers=max(1, len(todo))) as pool:
            for s, r in zip(todo, pool.map(lambda s: load_table(spark, raw, s, target, mode), todo)):
                done[s.name] = r
    # An aborted table isn't what its extract holds, so no later update may take it for that.
    digests = {name: "" if mode == ABORT else extract_digest(spark, raw, spec(name)) for name in done}
    publish(spark, target, state_of(spark, target) | {name: (target, digest) for name, digest in digests.items()})
    results = [done[s.name] for s in LOAD_ORDER if s.name in done]
    return spark.createDataFrame([r.__dict__ for r in results], RESULT_SCHEMA)


def refresh_with_text_sizes(spark: SparkSession, raw_dir: str, target: str) -> DataFrame:
    """`refresh`, with the UTF-8 bytes of each typed table's text, which tell wrongly decoded files."""
    results = refresh(spark, raw_dir, target)
    sizes = []
    for s in LOAD_ORDER:
        table = Warehouse(spark, target)[s.name]
        text = [F.coalesce(F.octet_length(c), F.lit(0)).cast("bigint") for c, kind in table.dtypes if kind == "string"]
        total = F.coalesce(F.sum(reduce(Column.__add__, text, F.lit(0).cast("bigint"))), F.lit(0))
        sizes.append(table.agg(F.lit(s.name).alias("table_name"), total.alias("text_bytes")))
    return results.join(reduce(DataFrame.unionByName, sizes), "table_name")


def load_levels() -> list[list[TableSpec]]:
    """Tables grouped by depth in the foreign-key graph: parents always in earlier groups."""
    depth: dict[str, int] = {}
    for s in LOAD_ORDER:
        depth[s.name] = 1 + max((depth[fk.parent] for fk in s.foreign_keys), default=-1)
    levels: dict[int, list[TableSpec]] = {}
    for s in LOAD_ORDER:
        levels.setdefault(depth[s.name], []).append(s)
    return [levels[d] for d in sorted(levels)]


#: Changes when the load rules or the stored layout do, so that older tables are not reused.
RULES_VERSION = 4
_REFRESHING = threading.Lock()


def _extract_files(spark: SparkSession, raw: RawTables, s: TableSpec) -> list[str]:
    """Names, sizes and times of the files of one extract, on any file system."""
    extract = raw.path(s.source)
    if extract is None:
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(extract)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return sorted(found)


def _digest(lines: list[str]) -> str:
    return hashlib.sha256("\n".join([str(RULES_VERSION), *lines]).encode()).hexdigest()[:32]


def extract_digest(spark: SparkSession, raw: RawTables, s: TableSpec) -> str:
    """Changes when a file of the extract does, or the load rules."""
    return _digest(_extract_files(spark, raw, s))


def _fingerprint(spark: SparkSession, raw_dir: str) -> str:
    """A digest of the folder's place and the names, sizes and times of all extract files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(raw_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    raw = RawTables(spark, raw_dir)
    return _digest([str(fs.makeQualified(path)), *(f for s in LOAD_ORDER for f in _extract_files(spark, raw, s))])


def warehouse(spark: SparkSession, raw_dir: str) -> Warehouse:
    """The refreshed warehouse for `raw_dir`, refreshed only when an extract has changed.

    What was written last for the same extracts is noted under the shared checkpoint folder, so
    later sessions find it too. A refresh happens again when the written tables are gone.
    """
    with _REFRESHING:
        note = f"{shared_dir(spark)}/velomart/refreshed/{_fingerprint(spark, raw_dir)}"
        if path_exists(spark, f"{note}/_SUCCESS"):
            target = spark.read.text(note).first()[0]
            if path_exists(spark, f"{table_path(target, LOAD_ORDER[-1].name)}/_SUCCESS"):
                return Warehouse(spark, target, raw_dir)
        target = scratch_path(spark, "warehouse")
        refresh(spark, raw_dir, target, QUARANTINE)
        spark.createDataFrame([(target,)], "target string").coalesce(1).write.mode("overwrite").text(note)
    return Warehouse(spark, target, raw_dir)
