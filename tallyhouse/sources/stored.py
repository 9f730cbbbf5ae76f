"""Versioned tables with atomic writes.

Every write goes to a new numbered folder and is committed only once Spark adds the ``_SUCCESS`` marker. A job
can therefore replace the table it is reading, a crash leaves the previous state intact, and nothing is ever
overwritten or deleted.
"""

import re
from collections.abc import Collection, Sequence
from functools import reduce
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import SetupError
from tallyhouse.operators.keyed import (
    KEY_PART,
    look_up,
    upsert_by_key,
    with_index,
    without_index,
)
from tallyhouse.runtime import filesystem
from tallyhouse.schema import HOUSEHOLD, METADATA_PREFIX, TRANSACTION_KEYS
from tallyhouse.sources.formats import WriteObserver, read_csv, unwatched, write_files
from tallyhouse.sources.indexed import read_indexed, write_indexed

_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")
_VERSION_PATTERN = re.compile(
    rf"v(\d+)-(full|folded|patch)(\d*)(?:-({_LABEL_PATTERN.pattern}))?"
)


class Version(NamedTuple):
    """A single write: a snapshot (``full``), changed rows (``patch``), or all patches so far compacted (``folded``)."""

    number: int
    kind: str
    label: str | None
    folder: str
    index_buckets: int


# Cache of the most recently loaded version and its DataFrame, keyed by version kind.
LoadedVersions = dict[str, tuple[Version, DataFrame]]


class Buckets(NamedTuple):
    """Hash partitioning of households into ``count`` buckets. ``wanted`` selects the buckets to read (default: all).

    Each bucket is sorted by household, so if ``households`` is also given, the scan skips all other row groups.
    """

    count: int
    wanted: Collection[int] | None = None
    households: Collection[int] = ()

    @property
    def column(self) -> str:
        """The name of the metadata column that stores the bucket ID."""
        return f"{METADATA_PREFIX}bucket_of_{self.count}"

    def of_row(self) -> Column:
        """Return an expression that hashes a row's household to its bucket ID."""
        return F.pmod(F.xxhash64(HOUSEHOLD), F.lit(self.count)).cast("int")


class VersionedTable:
    """A merge-on-read table: the latest full version in a folder, with all later patches applied.

    A patch upserts by ``keys``, replacing all rows for each key it contains; without keys it appends. The cost of a
    streaming write therefore depends on the changed rows, not the table size. A write may have a ``label``, such as
    a streaming batch ID, and is skipped if that label is already committed, which makes replays idempotent.

    With ``buckets``, rows are written by bucket, and reads are correct only for households in the selected buckets.
    Listing every bucket folder is slow and versions are immutable, so the most recently read full and compacted
    versions are cached in ``version_cache``, which instances for the same table may share.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: str = "parquet",
        keys: Sequence[str] = (),
        buckets: Buckets | None = None,
        version_cache: LoadedVersions | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.file_format = file_format
        self.keys = list(keys)
        self.buckets = buckets
        self._opened = {} if version_cache is None else version_cache

    def _attempts(self) -> list[Version]:
        matches = filter(
            None,
            map(
                _VERSION_PATTERN.fullmatch,
                filesystem.list_names(self.spark, self.folder),
            ),
        )
        return sorted(
            Version(
                int(match[1]),
                match[2],
                match[4],
                f"{self.folder}/{match[0]}",
                int(match[3] or 0),
            )
            for match in matches
        )

    def _is_complete(self, version: Version) -> bool:
        return filesystem.exists(self.spark, f"{version.folder}/_SUCCESS")

    def find(self, label: str) -> Version | None:
        """Return the committed version with the given label, if any."""
        return next(
            (v for v in self._attempts() if v.label == label and self._is_complete(v)),
            None,
        )

    def current(self, before: str | None = None) -> list[Version]:
        """Return the versions that make up the table now, or just prior to the write labeled ``before``."""
        cutoff = self.find(before) if before else None
        versions = []
        for version in reversed(
            list(takewhile(lambda v: v != cutoff, self._attempts()))
        ):
            is_compacted = (
                version.kind != "full" and versions and versions[0].kind == "folded"
            )
            if not is_compacted and self._is_complete(version):
                versions.insert(0, version)
                if version.kind == "full":
                    break
        return versions

    def since(self, number: int) -> list[Version]:
        """Return the committed versions after the given version number."""
        return [
            version
            for version in self._attempts()
            if version.number > number and self._is_complete(version)
        ]

    def _by_bucket(self, rows: DataFrame, kind: str) -> tuple[DataFrame, list[str]]:
        """Return the rows sorted by bucket, and the columns to partition them by.

        Full and compacted versions are partitioned by bucket. Patches are only sorted and rely on data skipping.
        """
        sort_cols = [self.buckets.column, HOUSEHOLD, *rows.columns[:2]]
        rows = rows.withColumn(self.buckets.column, self.buckets.of_row())
        if kind == "patch" or rows.isEmpty():
            return rows.sortWithinPartitions(*sort_cols), []
        return rows.orderBy(*sort_cols), [self.buckets.column]

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        label: str | None,
        partition_by: Sequence[str] = (),
        watch: WriteObserver = unwatched,
        index_buckets: int = 0,
    ) -> str:
        if label and not _LABEL_PATTERN.fullmatch(label):
            raise SetupError(
                f"the name {label!r} may hold only letters, digits, dots, hyphens and underscores"
            )
        if label and (committed := self.find(label)):
            return committed.folder
        next_number = (
            max((attempt.number for attempt in self._attempts()), default=0) + 1
        )
        folder = f"{self.folder}/v{next_number:06d}-{kind}{index_buckets or ''}" + (
            f"-{label}" if label else ""
        )
        if index_buckets:
            write_indexed(rows, folder, index_buckets, watch)
            return folder
        rows = without_index(rows)
        if self.buckets and HOUSEHOLD in rows.columns:
            rows, partition_by = self._by_bucket(rows, kind)
        write_files(rows, folder, self.file_format, partition_by, watch)
        return folder

    def replace(
        self,
        rows: DataFrame,
        label: str | None = None,
        partition_by: Sequence[str] = (),
        watch: WriteObserver = unwatched,
    ) -> str:
        """Write ``rows`` as a new full version and return its folder. An indexed table stays indexed."""
        versions = self.current() if self.keys and not self.buckets else []
        return self._write(
            rows,
            "full",
            label,
            partition_by,
            watch,
            versions[0].index_buckets if versions else 0,
        )

    def reindex(self, rows: DataFrame, index_buckets: int) -> str:
        """Write the ledger ``rows`` as a new full version bucketed by transaction key; 0 buckets removes the index."""
        return self._write(rows, "full", None, index_buckets=index_buckets)

    def patch(
        self,
        rows: DataFrame,
        label: str | None = None,
        watch: WriteObserver = unwatched,
    ) -> str:
        """Upsert or append ``rows`` as a new patch version and return its folder."""
        return self._write(rows, "patch", label, watch=watch)

    def fold(self) -> None:
        """Compact all patches into one version to keep reads cheap. The underlying full version is not rewritten."""
        deltas = [version for version in self.current() if version.kind != "full"]
        self._write(self.combine(None, deltas), "folded", None)

    def _open(self, versions: Sequence[Version]) -> DataFrame:
        reader = self.spark.read.format(self.file_format)
        first = versions[0]
        if len(versions) > 1 or first.kind == "patch":
            return reader.option("mergeSchema", len(versions) > 1).load(
                [version.folder for version in versions]
            )
        cached = self._opened.get(first.kind)
        if not cached or cached[0] != first:
            cached = self._opened[first.kind] = first, reader.load(first.folder)
        return cached[1]

    def load(self, *versions: Version) -> DataFrame:
        """Load the rows stored in the given versions, including metadata columns."""
        if self.file_format == "csv":
            return reduce(
                _union,
                (
                    read_csv(self.spark, version.folder, keep_empty=True)
                    for version in versions
                ),
            )
        df = self._open(versions)
        if (
            self.buckets
            and self.buckets.wanted is not None
            and self.buckets.column in df.columns
        ):
            bucket = F.col(self.buckets.column)
            df = df.filter(bucket.isNull() | bucket.isin(list(self.buckets.wanted)))
            if self.buckets.households:
                return df.filter(
                    f"{HOUSEHOLD} in ({', '.join(f'{household_id}L' for household_id in self.buckets.households)})"
                )
        return df

    def _newest_per_key(self, patches_df: DataFrame) -> DataFrame:
        version_number = F.regexp_extract(
            "_metadata.file_path", r"/v([0-9]+)-patch[^/]*/[^/]*\z", 1
        ).cast("bigint")
        versioned_df = patches_df.withColumn("_version", version_number)
        latest_df = versioned_df.groupBy(*self.keys).agg(
            F.max("_version").alias("_version")
        )
        return look_up(versioned_df, latest_df, latest_df.columns, "left_semi").drop(
            "_version"
        )

    def combine(
        self, table: DataFrame | None, versions: Sequence[Version]
    ) -> DataFrame | None:
        """Merge the given versions in order, on top of ``table`` if one is provided."""
        version_dfs = [
            self.load(version) for version in versions if version.kind != "patch"
        ]
        if patches := [version for version in versions if version.kind == "patch"]:
            patches_df = self.load(*patches)
            version_dfs.append(
                self._newest_per_key(patches_df)
                if self.keys and len(patches) > 1
                else patches_df
            )
        for df in map(without_notes, version_dfs):
            table = (
                df
                if table is None
                else (
                    upsert_by_key(table, df, self.keys)
                    if self.keys
                    else _union(table, df)
                )
            )
        return table

    def read(
        self, initial_df: DataFrame | None = None, before: str | None = None
    ) -> DataFrame | None:
        """Read the table, using ``initial_df`` as the base until a full version exists. Return None if there is no data."""
        versions = self.current(before)
        return self.combine(
            None if versions and versions[0].kind == "full" else initial_df, versions
        )

    def read_indexed(self, before: str | None = None) -> DataFrame | None:
        """Read an indexed table with its bucketing and index columns. Return None if the table is not indexed."""
        versions = self.current(before)
        if not versions or not (num_buckets := versions[0].index_buckets):
            return None
        base_df = without_notes(
            read_indexed(self.spark, versions[0].folder, num_buckets)
        )
        if (changes_df := self.combine(None, versions[1:])) is None:
            return base_df
        return upsert_by_key(
            base_df,
            with_index(changes_df).repartition(
                num_buckets, *TRANSACTION_KEYS, KEY_PART
            ),
            self.keys,
        )


def without_notes(rows: DataFrame) -> DataFrame:
    """Drop the internal metadata columns from a version's rows."""
    metadata_cols = [name for name in rows.columns if name.startswith(METADATA_PREFIX)]
    return rows.drop(*metadata_cols) if metadata_cols else rows


def _union(first: DataFrame, second: DataFrame) -> DataFrame:
    return first.unionByName(second, allowMissingColumns=True)
