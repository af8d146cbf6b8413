"""A keyed Parquet table with atomic upserts, for clusters without a table format.

Each write goes to a new folder and becomes visible only once its commit marker exists, so a failed
writer leaves the previous version readable. An upsert writes only the changed rows. To keep reads
fast, recent change sets are compacted together, and into the full snapshot only once they reach
half its size, so write cost scales with the changes rather than the table size. Concurrent writers
are not supported.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast import files
from renewcast.operators.pruning import build_key_filter
from renewcast.sources.schemas import Schema, to_ddl

_FOLDER_NAME_PATTERN = re.compile(r"(full|changes)-(\d+)(?:-from-(\d+))?")
_COMMIT_MARKER = "_COMMITTED"
_MAX_CHANGE_SETS = 8
_FULL = -1


class _VersionFolder(NamedTuple):
    """A change set for versions ``first`` to ``last``, or a full snapshot as of ``last``."""

    first: int
    last: int

    @property
    def name(self) -> str:
        if self.first == _FULL:
            return f"full-{self.last:010d}"
        return f"changes-{self.last:010d}" + f"-from-{self.first:010d}" * (
            self.first < self.last
        )


class VersionedTable:
    """A versioned table at ``path`` with one row per ``key``. Key columns must not be null.

    Folders written by this instance are deleted ``retained_versions`` versions after they are
    superseded, which gives readers time to finish. Folders from earlier runs are not deleted; see
    :meth:`superseded`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str],
        retained_versions: int = 30,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.retained_versions = retained_versions
        self._written_and_last_live: dict[_VersionFolder, int] = {}

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return _latest_version(self._live())

    def read(self) -> DataFrame:
        """Read the table at the latest committed version."""
        return self._rows(self._live(), lambda df: df)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows that match a row of ``keys_df`` on all of its columns."""
        live_folders = self._live()
        return (
            self._rows(live_folders, build_key_filter(keys_df))
            if live_folders
            else self.read()
        )

    def superseded(self) -> list[str]:
        """List the old version folders that new reads don't need, for a retention job to delete."""
        live_folders = self._live()
        older_folders = (
            folder
            for folder in self._folders()
            if folder.last < _latest_version(live_folders)
        )
        return sorted(
            self._path(folder) for folder in older_folders if folder not in live_folders
        )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        snapshot_folder = _VersionFolder(
            _FULL, self._next_version(self._live(), version)
        )
        self._expire([self._commit(self._typed(df), snapshot_folder)])

    def upsert(
        self, df: DataFrame, version: int | None = None, remove: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete the keys in ``remove``.

        ``df`` must have one row per key and share no keys with ``remove``. It is evaluated exactly
        once.
        """
        live_folders = self._live()
        if not live_folders:
            self.replace(df, version)
            return
        version = self._next_version(live_folders, version)
        changes_df = self._typed(df).withColumn("_removed", F.lit(False))
        if remove is not None:
            tombstones_df = remove.select(*self.key, F.lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        versioned_df = changes_df.withColumn("_version", F.lit(version).cast("long"))
        live_folders.append(
            self._commit(versioned_df, _VersionFolder(version, version))
        )
        self._expire(
            self._compacted(live_folders)
            if len(live_folders) > _MAX_CHANGE_SETS
            else live_folders
        )

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        version: int | None = None,
    ) -> None:
        """Union ``df`` with the stored rows for its keys, apply ``merge_fn``, and upsert."""
        existing_df = self.lookup(df.select(*self.key))
        self.upsert(merge_fn(existing_df.unionByName(self._typed(df))), version)

    def _rows(
        self,
        live_folders: list[_VersionFolder],
        filter_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        if not live_folders:
            null_columns = [
                F.lit(None).cast(dtype).alias(name)
                for name, dtype in self.schema.items()
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        snapshot_df = filter_fn(
            self.spark.read.schema(to_ddl(self.schema)).parquet(
                self._path(live_folders[0])
            )
        )
        if len(live_folders) == 1:
            return snapshot_df.select(*self.schema)
        changes_df = self._changes(live_folders[1:], filter_fn)
        unchanged_df = snapshot_df.join(
            changes_df.select(*self.key), self.key, "left_anti"
        )
        upserted_df = changes_df.filter(~F.col("_removed"))
        return unchanged_df.select(*self.schema).union(upserted_df.select(*self.schema))

    def _changes(
        self, folders: list[_VersionFolder], filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the latest change for each key in ``folders``."""
        changes_ddl = to_ddl(
            {**self.schema, "_removed": "boolean", "_version": "bigint"}
        )
        changes_df = filter_fn(
            self.spark.read.schema(changes_ddl).parquet(*map(self._path, folders))
        )
        if len(folders) == 1:
            return changes_df
        latest_change = F.max_by(F.struct(*changes_df.columns), "_version").alias(
            "newest"
        )
        return changes_df.groupBy(*self.key).agg(latest_change).select("newest.*")

    def _compacted(self, live_folders: list[_VersionFolder]) -> list[_VersionFolder]:
        """Compact the most recent folders into one and return the new live folders.

        Compaction starts at the oldest folder that is at most twice the combined size of all later
        ones, so a row is rewritten only when its folder grows by half.
        """
        sizes = [
            files.get_size_bytes(self.spark, self._path(folder))
            for folder in live_folders
        ]
        candidate_starts = (
            i for i in range(len(live_folders)) if sizes[i] <= 2 * sum(sizes[i + 1 :])
        )
        start = next(candidate_starts, len(live_folders) - 2)
        compacted_df = (
            self._changes(live_folders[start:], lambda df: df) if start else self.read()
        )
        compacted_folder = _VersionFolder(
            live_folders[start].first, live_folders[-1].last
        )
        return [
            *live_folders[:start],
            self._commit(
                compacted_df.sortWithinPartitions(*self.key), compacted_folder
            ),
        ]

    def _expire(self, live_folders: list[_VersionFolder]) -> None:
        for folder, last_live_version in list(self._written_and_last_live.items()):
            if folder in live_folders:
                self._written_and_last_live[folder] = _latest_version(live_folders)
            elif (
                _latest_version(live_folders) - last_live_version
                > self.retained_versions
            ):
                files.remove(self.spark, self._path(folder))
                del self._written_and_last_live[folder]

    def _folders(self) -> list[_VersionFolder]:
        matches = filter(
            None,
            map(
                _FOLDER_NAME_PATTERN.fullmatch,
                files.list_directory(self.spark, self.path),
            ),
        )
        return [
            _VersionFolder(_FULL if kind == "full" else int(first or last), int(last))
            for kind, last, first in (match.groups() for match in matches)
        ]

    def _live(self) -> list[_VersionFolder]:
        """Return the latest committed snapshot, then the fewest committed change sets since it."""
        live_folders: list[_VersionFolder] = []
        for folder in sorted(
            self._folders(), key=lambda folder: (-folder.last, folder.first)
        ):
            is_needed = not live_folders or folder.last < live_folders[0].first
            if is_needed and files.exists(
                self.spark, files.join(self._path(folder), _COMMIT_MARKER)
            ):
                live_folders.insert(0, folder)
        return live_folders

    def _next_version(
        self, live_folders: list[_VersionFolder], requested: int | None
    ) -> int:
        current = _latest_version(live_folders)
        if requested is not None and requested <= current:
            raise ValueError(
                f"{self.path} is at version {current} and can't go back to {requested}."
            )
        return current + 1 if requested is None else requested

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(
            [F.col(name).cast(dtype) for name, dtype in self.schema.items()]
        )

    def _path(self, folder: _VersionFolder) -> str:
        return files.join(self.path, folder.name)

    def _commit(self, df: DataFrame, folder: _VersionFolder) -> _VersionFolder:
        df.write.mode("overwrite").parquet(self._path(folder))
        files.create_marker(self.spark, files.join(self._path(folder), _COMMIT_MARKER))
        self._written_and_last_live[folder] = folder.last
        return folder


def _latest_version(live_folders: list[_VersionFolder]) -> int:
    return live_folders[-1].last if live_folders else -1
