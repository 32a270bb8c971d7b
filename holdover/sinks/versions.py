"""Copy-on-write updates for partitioned Parquet tables, which cannot be modified in place or overwritten mid-read."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdover.storage import Folder, materialise, scratch_scope

BUCKET = "bucket"
MAX_BUCKETS = 16_384
_BUCKET_BYTES = 32 << 20
# Smaller files are compacted when their buckets are rewritten. Larger ones are copied without a shuffle.
_SMALL_FILE_BYTES = 2 << 20
_LISTING = ".json"


@dataclass
class _Manifest:
    """Metadata for one table version: its schema and the folder of each non-empty bucket."""

    schema: dict
    n_buckets: int
    folders: dict[str, str] = field(default_factory=dict)
    note: dict = field(default_factory=dict)

    @property
    def entries(self) -> set[str]:
        return {folder.partition("/")[0] for folder in self.folders.values()}


class VersionedTable:
    """A table that is hash-partitioned into buckets by key. An update rewrites only the affected buckets.

    Each update writes to a new folder and then commits a manifest of all bucket locations, so a failed update
    leaves the table unchanged. Stale folders are deleted if this instance wrote them; ``outdated`` lists those
    from earlier runs.

    Args:
        keys: The primary key columns. The first is the bucketing key. If empty, the table has a single bucket.
        n_buckets: The initial bucket count. It increases when the buckets exceed 64 MB.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        n_buckets: int = 8,
    ) -> None:
        self.spark = spark
        self.keys = list(keys)
        self._first_buckets = n_buckets
        self._folder = Folder(spark, path)

    def exists(self, version: int | None = None) -> bool:
        return bool(self._listings(version))

    def note(self, version: int | None = None) -> dict:
        """Return the custom metadata committed with a version."""
        return self._listing(version).note if self.exists(version) else {}

    def read(
        self, version: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest.

        Args:
            among: Return only rows whose bucketing key is in this DataFrame, and scan only their buckets.
        """
        if among is None:
            manifest = self._listing(version)
            return self._scan(manifest, list(manifest.folders))
        df = self.read_buckets(among, version)
        return df.join(
            among.select(self.keys[0]).distinct(), self.keys[0], "left_semi"
        ).select(*df.columns)

    def read_buckets(self, keys: DataFrame, version: int | None = None) -> DataFrame:
        """Read all rows of the buckets that the bucketing key values in ``keys`` hash to."""
        manifest = self._listing(version)
        return self._scan(manifest, self._touched(keys, manifest))

    def replace(
        self, df: DataFrame, version: int | None = None, note: Mapping | None = None
    ) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._write(
            df,
            _Manifest(
                df.schema.jsonValue(), self._first_buckets, note=dict(note or {})
            ),
            version,
        )

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        *,
        new: DataFrame | None = None,
        instead_of: DataFrame | None = None,
        keep: Column | None = None,
        note: Mapping | None = None,
    ) -> None:
        """Insert or update the rows in ``df``, which must have one row per key.

        Args:
            version: The version number to commit. Reusing a number retries that update.
            new: Additional rows to insert without a key match, as their keys are known not to be in the table.
            instead_of: Additional keys whose rows are deleted.
            keep: Filter condition. Rows that do not satisfy it are dropped from the rewritten buckets.
        """
        base_version = None if version is None else version - 1
        keep = F.lit(True) if keep is None else keep
        if not self.exists(base_version):
            self.replace(
                (df if new is None else df.unionByName(new)).filter(keep), version, note
            )
            return
        manifest = self._listing(base_version)
        with scratch_scope():
            df = materialise(df)
            changed_keys = df.select(*self.keys)
            if instead_of is not None:
                changed_keys = changed_keys.union(instead_of.select(*self.keys))
            df = df if new is None else df.unionByName(new)
            affected_buckets = self._touched(
                (
                    changed_keys
                    if new is None
                    else changed_keys.union(new.select(*self.keys))
                ),
                manifest,
            )
            existing_df = self._scan(manifest, affected_buckets)
            unchanged_df = existing_df.join(changed_keys, self.keys, "left_anti")
            unchanged_folders = {
                bucket: manifest.folders[bucket]
                for bucket in manifest.folders.keys() - set(affected_buckets)
            }
            new_manifest = _Manifest(
                manifest.schema, manifest.n_buckets, unchanged_folders, dict(note or {})
            )
            if (
                self._bytes(manifest, affected_buckets)
                > len(existing_df.inputFiles()) * _SMALL_FILE_BYTES
            ):
                # The union coerces the key to the table's type, because the bucket hash depends on the type.
                self._write(
                    existing_df.limit(0).unionByName(df).filter(keep),
                    new_manifest,
                    version,
                    placed=unchanged_df.filter(keep),
                )
            else:
                self._write(
                    unchanged_df.unionByName(df).filter(keep), new_manifest, version
                )

    def outdated(self) -> list[str]:
        """Return the paths that the latest two versions do not reference."""
        referenced = self._needed(self._next_version() - 1)
        return [
            self._folder / name
            for name in self._folder.names()
            if name not in referenced
        ]

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(n_buckets))

    def _touched(self, df: DataFrame, manifest: _Manifest) -> list[str]:
        return [
            str(bucket)
            for (bucket,) in df.select(self._bucket(manifest.n_buckets))
            .distinct()
            .collect()
        ]

    def _scan(self, manifest: _Manifest, buckets: Sequence[str]) -> DataFrame:
        paths = [
            self._folder / manifest.folders[bucket]
            for bucket in buckets
            if bucket in manifest.folders
        ]
        return self.spark.read.schema(StructType.fromJson(manifest.schema)).parquet(
            *paths
        )

    def _bytes(self, manifest: _Manifest, buckets: Sequence[str]) -> int:
        return sum(
            self._folder.stored_bytes(manifest.folders[bucket])
            for bucket in manifest.folders.keys() & buckets
        )

    def _write(
        self,
        df: DataFrame,
        manifest: _Manifest,
        version: int | None,
        placed: DataFrame | None = None,
    ) -> None:
        version = self._next_version() if version is None else version
        mean_bucket_bytes = self._write_buckets(df, manifest, placed)
        if (
            self.keys
            and mean_bucket_bytes > 2 * _BUCKET_BYTES
            and manifest.n_buckets < MAX_BUCKETS
        ):
            table_df = self._scan(manifest, list(manifest.folders))
            manifest.n_buckets = min(
                manifest.n_buckets * math.ceil(mean_bucket_bytes / _BUCKET_BYTES),
                MAX_BUCKETS,
            )
            manifest.folders = {}
            # Each old bucket maps to only a few new ones, so its files are split without a shuffle.
            self._write_buckets(table_df.limit(0), manifest, table_df)

        latest_name_parts = (
            (self._listings(version) or [""])[-1].removesuffix(_LISTING).split("-")
        )
        attempt = (
            int(latest_name_parts[1]) + 1
            if latest_name_parts[0] == f"{version:012d}"
            else 0
        )
        self._folder.create_text(
            f"{version:012d}-{attempt:04d}{_LISTING}", json.dumps(asdict(manifest))
        )
        self._folder.remove_created(keep=self._needed(version))

    def _write_buckets(
        self, df: DataFrame, manifest: _Manifest, placed: DataFrame | None
    ) -> float:
        """Write the buckets, record them in ``manifest``, and return their mean size in bytes."""
        name = f"rows-{uuid.uuid4().hex}"
        if not self.keys:
            self._folder.create_table(name, df)
            manifest.folders["0"] = name
            return 0
        bucket = self._bucket(manifest.n_buckets)
        placed = None if placed is None else placed.withColumn(BUCKET, bucket)
        self._folder.create_partitions(
            name, df.withColumn(BUCKET, bucket), BUCKET, placed
        )
        output_folder = Folder(self.spark, self._folder / name)
        partitions = output_folder.names()
        manifest.folders |= {
            partition.removeprefix(f"{BUCKET}="): f"{name}/{partition}"
            for partition in partitions
        }
        return output_folder.stored_bytes() / max(len(partitions), 1)

    def _needed(self, version: int) -> set[str]:
        """Return the entries to retain, including the previous version's for concurrent readers and retries."""
        referenced = set()
        for retained_version in (version - 1, version):
            if manifest_names := self._listings(retained_version):
                referenced |= {
                    manifest_names[-1],
                    *self._listing(retained_version).entries,
                }
        return referenced

    def _listings(self, version: int | None) -> list[str]:
        manifest_names = [
            name for name in self._folder.names() if name.endswith(_LISTING)
        ]
        return [
            name
            for name in manifest_names
            if version is None or _parse_version_number(name) <= version
        ]

    def _listing(self, version: int | None) -> _Manifest:
        if not (manifest_names := self._listings(version)):
            raise FileNotFoundError(f"{self._folder.path} holds no complete version")
        return _Manifest(**json.loads(self._folder.read_text(manifest_names[-1])))

    def _next_version(self) -> int:
        return max(map(_parse_version_number, self._listings(None)), default=-1) + 1


def _parse_version_number(name: str) -> int:
    return int(name.partition("-")[0])
