"""Keyed tables split into buckets, with one commit for all tables of a run.

Rows are spread over buckets by a hash of their key, and every bucket is a few
Parquet folders. A commit is one small file that lists the folders of all tables,
so readers see either all tables as they were or all as a run leaves them, and a
run that stops midway changes nothing. A run only writes the buckets that its rows
change: other buckets go into the next commit with the folders that they had.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources.store import nan_as_null

BUCKETS = 8
# Folders of one bucket after which an insert writes the bucket anew as one.
MOST_FOLDERS = 8
# Up to this many offered keys are looked up by the filters stored in the files.
LOOKED_UP = 200


# Folders that this process wrote below each root, the only ones that it ever removes.
_written: dict[str, list[str]] = {}
# Commits that readers of this process hold.
_held: dict[str, list[int]] = {}


def folded(keys: Sequence[str], any_case: Sequence[str] = ()) -> list[Column]:
    return [F.lower(k) if k in any_case else F.col(k) for k in keys]


def fingerprint(schema: T.StructType) -> Column:
    """What tells two rows apart, without moving their texts: a hash of all plain columns
    and of which of them are missing, and nested columns as they are."""
    nested = [f.name for f in schema if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]
    plain = [f.name for f in schema if f.name not in nested]
    return F.struct(F.xxhash64(F.lit(0), *[F.col(c).isNull() for c in plain], *plain).alias("_hash"), *nested)


class BucketStore:
    """The committed tables below ``root``. New tables get ``buckets`` buckets; with more
    of them, small changes write less of a table."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._hadoop.Path(self.root).getFileSystem(self._conf)
        self._written = _written.setdefault(self.root, [])
        self._held = _held.setdefault(self.root, [])

    def commits(self) -> list[int]:
        folder = self._hadoop.Path(f"{self.root}/commits")
        names = [f.getPath().getName() for f in self._fs.listStatus(folder)] if self._fs.exists(folder) else []
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    def tables(self, commit: int | None = None) -> dict:
        """What a commit (default: the last) lists for each table."""
        known = self.commits()
        if not known:
            return {}
        path = self._hadoop.Path(f"{self.root}/commits/{known[-1] if commit is None else commit}.json")
        source = self._fs.open(path)
        try:
            return json.loads(bytes(source.readAllBytes()))
        finally:
            source.close()

    def read(self, name: str, commit: int | None = None) -> DataFrame | None:
        """A table as committed, or None if there is none of that name."""
        table = self.tables(commit).get(name)
        return None if table is None else self.rows(table)

    def rows(self, table: dict, buckets: Sequence[int] | None = None, hidden: bool = False) -> DataFrame:
        """Rows of a listed table, or of some of its buckets; ``hidden`` with the key hash."""
        schema = T.StructType.fromJson(table["schema"])
        full = T.StructType([*schema.fields, T.StructField("_key", T.LongType())]) if hidden else schema
        paths = [f"{self.root}/{f['folder']}/_bucket={f['bucket']}" for f in table["files"] if buckets is None or f["bucket"] in buckets]
        return self.spark.read.schema(full).parquet(*paths) if paths else self.spark.createDataFrame([], full)

    def begin(self, empty: bool = False) -> Change:
        """Start a change; an ``empty`` one as if no table were stored, to build tables that
        another change then takes over."""
        change = Change(self)
        if empty:
            change.state = {}
        return change

    def write(self, name: str, df: DataFrame) -> None:
        """Replace one table and commit."""
        change = self.begin()
        change.replace(name, df)
        change.commit()

    @contextmanager
    def hold(self) -> Iterator[int]:
        """The last commit, whose files stay until the block ends, whatever expires."""
        commit = self.commits()[-1]
        self._held.append(commit)
        try:
            yield commit
        finally:
            self._held.remove(commit)

    def expire(self, keep: int | None = None) -> int:
        """Remove folders that this process wrote and that no commit lists: what a change
        only compared, and with ``keep`` also what only commits before the last ``keep``
        list. Readers of older commits must hold them. Returns how many were removed."""
        commits = self.commits()
        kept = commits if keep is None else {*commits[-keep:], *self._held}
        used = {f["folder"] for c in kept for t in self.tables(c).values() for f in t["files"]}
        old = [folder for folder in self._written if folder not in used]
        for folder in old:
            self._fs.delete(self._hadoop.Path(f"{self.root}/{folder}"), True)
            self._written.remove(folder)
        return len(old)


class Change:
    """Changes to several tables that one commit makes visible. Its own reads see them
    before. ``added``, ``changed`` and ``removed`` count keys per table."""

    def __init__(self, store: BucketStore):
        self.store, self.spark = store, store.spark
        self.base = (store.commits() or [0])[-1]
        self.state = store.tables(self.base) if self.base else {}
        self.added: dict[str, int] = {}
        self.changed: dict[str, int] = {}
        self.removed: dict[str, int] = {}

    def read(self, name: str) -> DataFrame | None:
        return self.store.rows(self.state[name]) if name in self.state else None

    def count(self, name: str) -> int:
        """Rows of a table, from the counts listed with its files."""
        return sum(f["rows"] for f in self.state[name]["files"])

    def _write(self, name: str, df: DataFrame, keys: Sequence[str], any_case: Sequence[str], buckets: int) -> list[dict]:
        """Write rows by bucket into a new folder; lists it once for every bucket. Each task
        writes its own rows of every bucket, so a bucket never has to fit a task."""
        folder = f"tables/{name}/{uuid.uuid4().hex}"
        keyed = nan_as_null(df).withColumn("_key", F.xxhash64(*folded(keys, any_case)))
        (keyed.withColumn("_bucket", F.pmod("_key", F.lit(buckets)).cast("int"))
         .write.partitionBy("_bucket").option("compression", "zstd").option("parquet.bloom.filter.enabled#_key", "true")
         .option("parquet.bloom.filter.adaptive.enabled", "true").parquet(f"{self.store.root}/{folder}"))
        self.store._written.append(folder)
        written = self.spark.read.schema("_key long, _bucket int").parquet(f"{self.store.root}/{folder}")
        return [{"bucket": r["_bucket"], "folder": folder, "rows": r["count"]} for r in written.groupBy("_bucket").count().collect()]

    def _known(self, name: str, df: DataFrame) -> dict:
        """The table's entry, made empty if it is new."""
        entry = self.state.get(name)
        if entry is None:
            fields = [T.StructField(f.name, f.dataType, True) for f in df.schema.fields]
            entry = {"schema": T.StructType(fields).jsonValue(), "buckets": self.store.buckets, "files": []}
        return self.state.setdefault(name, entry)

    def _offer(self, name: str, source: DataFrame, keys: Sequence[str], any_case: Sequence[str]) -> tuple[dict, dict, list[int]]:
        table = self._known(name, source)
        files = self._write(name, source, keys, any_case, table["buckets"])
        return table, table | {"files": files}, [f["bucket"] for f in files]

    def _tally(self, name: str, added: int, changed: int = 0, removed: int = 0) -> None:
        for counts, n in ((self.added, added), (self.changed, changed), (self.removed, removed)):
            counts[name] = counts.get(name, 0) + n

    def _compare(self, name: str, table: dict, offered: dict, touched: Sequence[int], keys: Sequence[str],
                 any_case: Sequence[str], deletes: bool) -> set[int]:
        """Count the offered keys that are new or have other values, and with ``deletes``
        the stored ones not offered; returns the buckets that differ."""
        same, bucket = [f"_{i}" for i in range(len(keys))], F.pmod("_key", F.lit(table["buckets"])).cast("int")
        # Columns that are alike wherever the keys are need no comparing.
        others = [f for f in T.StructType.fromJson(table["schema"]) if f.name not in keys or f.name in any_case]
        values = fingerprint(T.StructType(others))
        side = lambda rows, label: rows.select(bucket.alias("bucket"), *[k.alias(c) for c, k in zip(same, folded(keys, any_case))], values.alias(label))
        new, old = side(self.store.rows(offered, hidden=True), "_new"), side(self.store.rows(table, touched, hidden=True), "_old")
        both = new.join(old, ["bucket", *same], "full" if deletes else "left")
        is_new, is_gone = F.col("_old").isNull(), F.col("_new").isNull()
        counts = (both.where(~F.col("_new").eqNullSafe(F.col("_old")))
                  .groupBy("bucket")
                  .agg(F.count_if(is_new).alias("added"), F.count_if(~is_new & ~is_gone).alias("changed"), F.count_if(is_gone).alias("removed"))).collect()
        self._tally(name, *[sum(r[c] for r in counts) for c in ("added", "changed", "removed")])
        return {r["bucket"] for r in counts}

    def upsert(self, name: str, source: DataFrame, keys: Sequence[str]) -> int:
        """Rows of ``source``, one per key, replace stored ones of the same key; others
        stay. Only buckets in which a row is new or different are written. Where most rows
        are offered, these stay as written and the others are put beside them. Returns
        the number of offered rows."""
        table, offered, touched = self._offer(name, source, keys, ())
        rows = sum(f["rows"] for f in offered["files"])
        if not table["files"]:
            table["files"] = offered["files"]
            self._tally(name, rows)
            return rows
        differ = self._compare(name, table, offered, touched, keys, (), deletes=False)
        if differ:
            fresh = self.store.rows(offered, differ)
            kept = self.store.rows(table, differ).join(fresh.select(*keys), list(keys), "left_anti")
            most = 2 * rows > sum(f["rows"] for f in table["files"])
            written = self._write(name, kept if most else kept.unionByName(fresh), keys, (), table["buckets"])
            if most:
                written += [f for f in offered["files"] if f["bucket"] in differ]
            table["files"] = [f for f in table["files"] if f["bucket"] not in differ] + written
        return rows

    def insert(self, name: str, source: DataFrame, keys: Sequence[str], any_case: Sequence[str] = ()) -> int:
        """Rows of ``source``, one per key, whose key is not stored are added in a folder
        of their own; stored rows are not written again. Keys in ``any_case`` are the same
        whatever their letter case. Returns the number of added rows."""
        table, offered, touched = self._offer(name, source, keys, any_case)
        written, fresh = offered["files"], self.store.rows(offered)
        if table["files"]:
            known = self.possible(table, offered, touched)
            known = known.select(*[k.alias(f"_{i}") for i, k in enumerate(folded(keys, any_case))])
            fresh = fresh.join(known, [k == F.col(f"_{i}") for i, k in enumerate(folded(keys, any_case))], "left_anti")
            full = {b for b in touched if sum(f["bucket"] == b for f in table["files"]) >= MOST_FOLDERS}
            written = self._write(name, fresh, keys, any_case, table["buckets"])
            full &= {f["bucket"] for f in written}
            table["files"] += written
            if full:
                joined = self._write(name, self.store.rows(table, full), keys, any_case, table["buckets"])
                table["files"] = [f for f in table["files"] if f["bucket"] not in full] + joined
        else:
            table["files"] = written
        rows = sum(f["rows"] for f in written)
        self._tally(name, rows)
        return rows

    def possible(self, table: dict, offered: dict, touched: Sequence[int]) -> DataFrame:
        """Stored rows that may share a key with offered ones, with the key hash. Few
        keys are compared with the Bloom filters of the files, and files that cannot
        hold any of them are not read; else whole buckets are."""
        stored = self.store.rows(table, touched, hidden=True)
        if sum(f["rows"] for f in offered["files"]) > LOOKED_UP:
            return stored
        wanted = [r["_key"] for r in self.store.rows(offered, hidden=True).select("_key").distinct().collect()]
        # Written out one by one, since a longer list of values would reach the files as a range only.
        return stored.where(reduce(or_, [F.col("_key") == k for k in wanted], F.lit(False)))

    def sync(self, name: str, target: DataFrame, keys: Sequence[str], any_case: Sequence[str] = ()) -> None:
        """Make the table equal to ``target``, one row per key. Buckets without a
        difference keep their files."""
        table, offered, _ = self._offer(name, target, keys, any_case)
        fields = [T.StructField(f.name, f.dataType, True) for f in target.schema.fields]
        self._settle(name, table, offered | {"schema": T.StructType(fields).jsonValue()}, keys, any_case)

    def take_over(self, name: str, built: Change, keys: Sequence[str], any_case: Sequence[str] = ()) -> None:
        """``sync`` with a table that another change to the same store has written by the same
        keys. Its files are used as they are."""
        rows, offered = built.read(name), built.state[name]
        table = self._known(name, rows)
        if table["buckets"] == offered["buckets"]:
            self._settle(name, table, offered, keys, any_case)
        else:
            self.sync(name, rows, keys, any_case)

    def _settle(self, name: str, table: dict, offered: dict, keys: Sequence[str], any_case: Sequence[str]) -> None:
        """Use the offered files for every bucket that differs."""
        if table["files"]:
            differ = self._compare(name, table, offered, range(table["buckets"]), keys, any_case, deletes=True)
        else:
            differ = set(range(table["buckets"]))
            self._tally(name, sum(f["rows"] for f in offered["files"]))
        table["schema"] = offered["schema"]
        table["files"] = [f for f in table["files"] if f["bucket"] not in differ] + [f for f in offered["files"] if f["bucket"] in differ]

    def replace(self, name: str, df: DataFrame) -> None:
        """Write the table anew, for tables without a key."""
        self.state.pop(name, None)
        table = self._known(name, df)
        table["files"] = self._write(name, df, df.columns, (), table["buckets"])

    def reset(self, name: str, schema: str) -> None:
        """Start the table over as an empty one."""
        self.state.pop(name, None)
        self._known(name, self.spark.createDataFrame([], schema))

    def commit(self) -> int:
        """Make all changes visible at once. Fails if another run has committed since
        this one began; its changes are then not visible."""
        store, number = self.store, self.base + 1
        path, draft = (store._hadoop.Path(f"{store.root}/commits/{n}") for n in (f"{number}.json", f".{uuid.uuid4().hex}"))
        out = store._fs.create(draft, True)
        out.write(json.dumps(self.state).encode())
        out.close()
        files = store._hadoop.FileContext.getFileContext(path.toUri(), store._conf)
        none = self.spark.sparkContext._gateway.new_array(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Options.Rename, 0)
        files.rename(files.makeQualified(draft), files.makeQualified(path), none)
        self.base = number
        return number
