"""Parquet tables that are upserted together in atomic, exactly-once loads.

A load writes only its changed rows to `<root>/<table>/load_no=<n>`, followed by a commit marker.
Readers only see committed loads, so an interrupted load is invisible and is overwritten on retry.
A store supports one writer at a time.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    concat_ws,
    count,
    desc,
    isnull,
    lit,
    spark_partition_id,
    xxhash64,
)

from tillwatch.frames import union_all
from tillwatch.operators.key_filter import possible_matches
from tillwatch.operators.ranking import top_n_per_key
from tillwatch.operators.skew import estimate_hot_keys, is_hot_key, null_safe_join
from tillwatch.schema import to_ddl
from tillwatch.session import run_concurrently
from tillwatch.sources.folders import create_json, list_names, read_json, remove

# Maximum number of lookup keys to push down to Parquet. More would touch most pages anyway.
MAX_LISTED_KEYS = 2_000
_KEY_SAMPLE_ROWS = 4 * MAX_LISTED_KEYS

_MARKER_SUFFIX = ".json"
_LOOKUP_HASH_COLUMN = "_locator"
# A lookup reads a whole page for each key, so limit pages to a fifth of the default row count.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 4_000}


@dataclass(frozen=True)
class Table:
    """Merge semantics and storage layout of a table.

    With `keys`, rows are upserted by key, and a row that fails the SQL predicate `live` acts as a
    tombstone. Without keys, the table is append-only.

    A table with `lookup` columns is sorted by their hash, so that point lookups skip nearly all
    files and pages.

    `codec` overrides the session's Parquet compression codec.
    """

    keys: Sequence[str] = ()
    live: str = "true"
    partition_by: Sequence[str] = ()
    lookup: Sequence[str] = ()
    codec: str | None = None


def derive_load_name(prefix: str, df: DataFrame) -> str:
    """Derive a deterministic load name from the contents of `df`, independent of row order."""
    return f"{prefix}-{df.agg(content_fingerprint(df)).first()[0]}"


def content_fingerprint(df: DataFrame) -> Column:
    """Return an aggregate that combines the row count and the sum of row hashes into a string."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    return concat_ws("-", count("*"), F.sum(row_hash.cast("decimal(20)")))


def _collect_lookup_hashes(keys_df: DataFrame) -> list[int] | None:
    """Collect the distinct key hashes, or return None if there are more than `MAX_LISTED_KEYS`.

    The first rows are usually enough to decide. The rest are scanned only if that sample has few
    distinct keys.
    """
    hashes_df = keys_df.select(xxhash64(*keys_df.columns))
    hash_rows = hashes_df.take(_KEY_SAMPLE_ROWS)
    if len(hash_rows) == _KEY_SAMPLE_ROWS and len(set(hash_rows)) <= MAX_LISTED_KEYS:
        hash_rows = hashes_df.distinct().take(MAX_LISTED_KEYS + 1)
    hashes = sorted({row[0] for row in hash_rows})
    return hashes if len(hashes) <= MAX_LISTED_KEYS else None


def _filter_by_lookup_keys(
    df: DataFrame, keys_df: DataFrame, is_unique: bool, exact: bool
) -> DataFrame:
    """Filter `df` to the lookup keys in `keys_df`, allowing false positives unless `exact`."""
    keys = keys_df.columns
    distinct_keys_df = keys_df.distinct()
    if (hashes := _collect_lookup_hashes(keys_df)) is not None:
        pruned_df = df.filter(
            f"{_LOOKUP_HASH_COLUMN} IN ({', '.join(f'{h}L' for h in hashes) or 'NULL'})"
        )
        return (
            null_safe_join(pruned_df, broadcast(distinct_keys_df), keys, "left_semi")
            if exact
            else pruned_df
        )
    if not exact:
        return possible_matches(df, keys_df, keys)
    is_hot = is_hot_key(keys, [] if is_unique else estimate_hot_keys(df, keys))
    candidates_df = possible_matches(df.filter(~is_hot), distinct_keys_df, keys)
    cold_matches_df = null_safe_join(candidates_df, distinct_keys_df, keys, "left_semi")
    hot_keys_df = broadcast(distinct_keys_df.filter(is_hot))
    return cold_matches_df.union(
        null_safe_join(df.filter(is_hot), hot_keys_df, keys, "left_semi")
    )


class Store:
    """A set of tables under one root folder, as of the last committed load.

    Compaction is tiered: every `fold`-th load compacts the loads since the previous compaction, and
    likewise at each higher power of `fold`. Both read and write amplification therefore grow
    logarithmically with the number of loads.
    A writer deletes its own superseded loads one compaction later, so that in-flight readers can
    finish. It never deletes loads written by earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: Mapping[str, Table],
        fold: int = 16,
    ):
        self.spark = spark
        self.root = root
        self._tables = tables
        self._fold = fold
        names = list_names(spark, f"{root}/_loads")
        markers = [name for name in names if name.endswith(_MARKER_SUFFIX)]
        self.loads = [
            unquote(name.removesuffix(_MARKER_SUFFIX).partition("-")[2])
            for name in markers
        ]
        self._state = {"parts": [], "schemas": {}, "notes": {}}
        self._first_own = len(self.loads)
        self._superseded = []
        if markers:
            self._state = read_json(spark, f"{root}/_loads/{markers[-1]}")

    @property
    def notes(self) -> dict:
        """Small metadata values committed alongside the tables."""
        return self._state["notes"]

    def read(
        self, table: str, matching: DataFrame | None = None, exact: bool = True
    ) -> DataFrame:
        """Read the current snapshot of a table.

        With `matching`, return only rows that match it on the table's `lookup` columns, which must
        be a subset of the table's keys if it has any. This filter is applied first.

        Callers that join on those columns anyway can pass `exact=False`. The result may then have a
        few false positives, but the filter needs only one scan and does not shuffle stored rows.
        """
        df, spec = self._scan(table), self._tables[table]
        if matching is not None:
            keys_df = matching.select(*spec.lookup)
            df = _filter_by_lookup_keys(
                df, keys_df, is_unique=spec.lookup == spec.keys, exact=exact
            )
        if len(self._state["parts"]) > 1:
            df = self._latest(table, df)
        return df.filter(spec.live).drop("load_no", _LOOKUP_HASH_COLUMN)

    def versions(
        self, table: str, load_numbers: Sequence[int] | None = None
    ) -> DataFrame:
        """Return stored row versions with `load_no`, including superseded rows and tombstones."""
        return self._scan(table, load_numbers).drop(_LOOKUP_HASH_COLUMN)

    def stage(
        self, changes: Mapping[str, DataFrame], ranged: Sequence[str] = ()
    ) -> None:
        """Write the next load's data files, which stay invisible until the load is committed."""
        writes = [
            partial(self._write, name, changes[name], name in ranged)
            for name in changes
        ]
        run_concurrently(self.spark, writes)

    def commit(
        self,
        load_name: str,
        changes: Mapping[str, DataFrame],
        ranged: Sequence[str] = (),
        **notes,
    ) -> None:
        """Commit every table's changed rows, at most one per key, as the load `load_name`.

        Tables in `ranged` skip the shuffle. They must already be partitioned on their lookup
        columns with `repartition_by_hash_range`.
        """
        if load_name in self.loads:
            raise ValueError(f"load {load_name!r} is already in {self.root}")
        self.stage(changes, ranged)
        load_no = len(self.loads)
        schemas = self._state["schemas"]
        compacted = self._folded()
        state = {
            "parts": [part for part in self._state["parts"] if part not in compacted]
            + [load_no],
            "schemas": {
                t: schemas.get(t, {}) | dict(changes[t].dtypes) for t in self._tables
            },
            "notes": self.notes | notes,
        }
        marker = f"{load_no:010d}-{quote(load_name, safe='')}{_MARKER_SUFFIX}"
        create_json(self.spark, f"{self.root}/_loads/{marker}", state)
        self._state = state
        self.loads.append(load_name)
        if compacted:
            for table, part in product(self._tables, self._superseded):
                remove(self.spark, f"{self.root}/{table}/load_no={part}")
            self._superseded = [part for part in compacted if part >= self._first_own]

    def _scan(self, table: str, load_numbers: Sequence[int] | None = None) -> DataFrame:
        if not self.loads:
            raise LookupError(f"nothing has been loaded into {self.root}")
        folder = f"{self.root}/{table}"
        fields = self._state["schemas"][table] | {
            _LOOKUP_HASH_COLUMN: "bigint",
            "load_no": "int",
        }
        paths = [
            f"{folder}/load_no={load_no}"
            for load_no in load_numbers or self._state["parts"]
        ]
        reader = self.spark.read.schema(to_ddl(fields)).option("basePath", folder)
        return reader.parquet(*paths).select(*fields)

    def _folded(self) -> list[int]:
        """Return the numbers of the earlier loads that the next load will compact."""
        load_count, span = len(self.loads) + 1, 1
        while load_count % (span * self._fold) == 0:
            span *= self._fold
        return [part for part in self._state["parts"] if part >= load_count - span]

    def _latest(self, table: str, versions_df: DataFrame) -> DataFrame:
        keys = self._tables[table].keys
        return (
            top_n_per_key(versions_df, keys, [desc("load_no")]) if keys else versions_df
        )

    def _write(self, table: str, df: DataFrame, is_range_partitioned: bool) -> None:
        load_no = len(self.loads)
        spec = self._tables[table]
        if to_compact := self._folded():
            versions = [
                self.versions(table, to_compact),
                df.withColumn("load_no", lit(load_no)),
            ]
            df = self._latest(table, union_all(versions)).drop("load_no")
        if spec.lookup:
            # Salt with the source partition ID to spread a hot key across several files.
            helper_columns = {
                _LOOKUP_HASH_COLUMN: xxhash64(*spec.lookup),
                "_origin": spark_partition_id(),
            }
            sort_columns = [*spec.partition_by, _LOOKUP_HASH_COLUMN]
            df = df.withColumns(helper_columns)
            if to_compact or not is_range_partitioned:
                df = df.repartitionByRange(*sort_columns, "_origin")
            df = df.sortWithinPartitions(*sort_columns).drop("_origin")
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer = writer.options(**_SMALL_PAGE_OPTIONS) if spec.lookup else writer
        writer = writer.option("compression", spec.codec) if spec.codec else writer
        writer.partitionBy(*spec.partition_by).parquet(
            f"{self.root}/{table}/load_no={load_no}"
        )
