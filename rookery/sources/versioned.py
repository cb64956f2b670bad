"""A keyed, versioned Parquet table with atomic commits."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, max_by, struct
from pyspark.sql.types import StructType

from rookery.plans.checkpoints import materialize
from rookery.sources.buckets import lookup_bucketed, write_bucketed
from rookery.sources.files import Files

# Compaction rewrites the snapshot once the merged deltas reach this fraction of its row count.
_COMPACTION_RATIO = 0.25


@dataclass(frozen=True)
class _DataSegment:
    """A data directory holding either a full snapshot or a delta with a `_deleted` column."""

    folder: str
    schema: dict
    is_snapshot: bool
    buckets: int | None


class VersionedTable:
    """A merge-on-read table in which each numbered version is a snapshot plus subsequent deltas.

    Each write goes to a new directory and becomes visible once a commit marker references it.
    Readers therefore see only complete versions, and an interrupted write leaves the previous
    version readable. Writing an existing version is a no-op, so replaying a load or micro-batch is
    idempotent. Data is never overwritten or deleted. Concurrent writers are not supported, and keys
    must be non-null.

    Deltas are compacted once there are `changes_per_merge` of them. If `lookup`, a subset of the
    keys, is set, compacted data is bucketed by it so that `read(matching=...)` does not shuffle it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        changes_per_merge: int = 16,
        lookup: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._changes_per_merge = changes_per_merge
        self._lookup = list(lookup)
        self._files = Files(spark)

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if there is none.

        The pointer file is written before the commit marker, so it records both the pending
        version and the previous one to fall back on.
        """
        if not self._files.exists(self._pointer):
            return max(self._versions(), default=None)
        pending, previous = json.loads(self._files.read_text(self._pointer))
        return pending if self.has(pending) else previous

    def has(self, version: int) -> bool:
        return self._files.exists(self._marker(version))

    def replace(
        self, df: DataFrame, version: int | None = None, num_buckets: int | None = None
    ) -> None:
        """Replace the table's contents with `df`, as `version` or by default the next version.

        Pass `num_buckets` if `df` is already repartitioned by `lookup` into that many partitions.
        """
        if (version := self._new_version(version)) is not None:
            snapshot = self._write(
                df, version, is_snapshot=True, bucketed=True, dealt=num_buckets
            )
            self._commit(version, snapshot, [snapshot])

    def upsert(
        self, df: DataFrame, version: int | None = None, delete: DataFrame | None = None
    ) -> None:
        """Delete the keys in `delete`, then upsert `df`. The changes are written as a delta."""
        if (version := self._new_version(version)) is None:
            return
        changes = df.withColumn("_deleted", lit(False))
        if delete is not None:
            tombstones = delete.select(*self.keys, lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        new_segment = self._write(changes, version, is_snapshot=False, bucketed=False)
        segments = [*self._parts(None), new_segment]
        if (
            sum(not segment.is_snapshot for segment in segments)
            >= self._changes_per_merge
        ):
            segments = self._merged(segments, version)
        self._commit(version, new_segment, segments)

    def read(
        self, version: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of `version`, or by default the latest version.

        If `matching` is given, the table is semi-joined with it on all of its columns. The join is
        applied before segments are merged, so a small lookup shuffles little data.
        """
        if not (segments := self._parts(version)):
            raise FileNotFoundError(f"no committed version in {self.path}")
        if matching is not None and any(segment.buckets for segment in segments):
            matching = materialize(matching)
        segment_dfs = [self._load(segment, matching) for segment in segments]
        if not segments[0].is_snapshot:
            return _drop_tombstones(self._newest(segment_dfs))
        snapshot, *deltas = segment_dfs
        if not deltas:
            return snapshot
        if matching is not None:
            return _drop_tombstones(
                self._newest([snapshot.withColumn("_deleted", lit(False)), *deltas])
            )
        changed_keys = reduce(
            DataFrame.union, (delta.select(*self.keys) for delta in deltas)
        )
        unchanged = snapshot.join(changed_keys, self.keys, "left_anti").select(
            *snapshot.columns
        )
        return unchanged.unionByName(_drop_tombstones(self._newest(deltas)))

    def upserted(self, version: int) -> DataFrame:
        """Return the rows inserted or updated by the `upsert` that committed `version`."""
        return _drop_tombstones(
            self._load(_DataSegment(**self._entry(version)["written"]))
        )

    def expired_folders(self, min_version: int) -> list[str]:
        """List data directories not needed from `min_version` onward, for the caller to delete."""
        commits = [
            self._entry(version)
            for version in self._versions()
            if version >= min_version
        ]
        in_use = {
            s["folder"]
            for commit in commits
            for s in (commit["written"], *commit["parts"])
        }
        in_use |= {segment.folder for segment in self._parts(min_version)}
        candidates = (
            d
            for d in self._files.names(f"{self.path}/data")
            if int(d[:12]) < min_version
        )
        return [
            f"{self.path}/data/{folder}"
            for folder in candidates
            if folder not in in_use
        ]

    def _newest(self, deltas: list[DataFrame]) -> DataFrame:
        """Return the latest change for each key. `deltas` must be ordered oldest first."""
        sequenced = (delta.withColumn("_age", lit(i)) for i, delta in enumerate(deltas))
        value_cols = [name for name in deltas[0].columns if name not in self.keys]
        latest = max_by(struct(*value_cols), expr("struct(_age, NOT _deleted)")).alias(
            "last"
        )
        deduplicated = (
            reduce(DataFrame.unionByName, sequenced).groupBy(*self.keys).agg(latest)
        )
        return deduplicated.select(*self.keys, "last.*")

    def _merged(self, segments: list[_DataSegment], version: int) -> list[_DataSegment]:
        snapshots = [segment for segment in segments if segment.is_snapshot]
        changes = materialize(
            self._newest([self._load(s) for s in segments[len(snapshots) :]])
        )
        if (
            snapshots
            and changes.count() < _COMPACTION_RATIO * self._load(snapshots[0]).count()
        ):
            return [
                *snapshots,
                self._write(changes, version, is_snapshot=False, bucketed=True),
            ]
        snapshot_dfs = [
            self._load(s).withColumn("_deleted", lit(False)) for s in snapshots
        ]
        compacted = _drop_tombstones(self._newest([*snapshot_dfs, changes]))
        return [self._write(compacted, version, is_snapshot=True, bucketed=True)]

    def _new_version(self, version: int | None) -> int | None:
        """Return the version number to write, or None if that version is already committed."""
        latest = self.latest_version()
        next_version = 0 if latest is None else latest + 1
        if version is None or version >= next_version:
            return next_version if version is None else version
        if not self.has(version):
            raise ValueError(
                f"version {version} cannot follow version {latest} of {self.path}"
            )
        return None

    def _parts(self, version: int | None) -> list[_DataSegment]:
        if version is None:
            version = self.latest_version()
        elif not self.has(version):
            version = max((v for v in self._versions() if v < version), default=None)
        return (
            []
            if version is None
            else [_DataSegment(**s) for s in self._entry(version)["parts"]]
        )

    def _versions(self) -> list[int]:
        return [int(name) for name in self._files.names(f"{self.path}/commits")]

    @property
    def _pointer(self) -> str:
        return f"{self.path}/latest.json"

    def _marker(self, version: int) -> str:
        return f"{self.path}/commits/{version:012d}"

    def _entry(self, version: int) -> dict:
        return json.loads(self._files.read_text(self._marker(version)))

    def _write(
        self,
        df: DataFrame,
        version: int,
        is_snapshot: bool,
        bucketed: bool,
        dealt: int | None = None,
    ) -> _DataSegment:
        folder = f"{version:012d}-{uuid.uuid4().hex}"
        num_buckets = None
        if bucketed and self._lookup:
            num_buckets = write_bucketed(
                df, f"{self.path}/data/{folder}", self._lookup, dealt
            )
        else:
            df.write.parquet(f"{self.path}/data/{folder}", compression="zstd")
        return _DataSegment(
            folder, df.schema.toNullable().jsonValue(), is_snapshot, num_buckets
        )

    def _commit(
        self, version: int, new_segment: _DataSegment, segments: list[_DataSegment]
    ) -> None:
        commit = {
            "written": asdict(new_segment),
            "parts": [asdict(s) for s in segments],
        }
        self._files.write_text(
            self._pointer, json.dumps([version, self.latest_version()]), True
        )
        self._files.write_text(self._marker(version), json.dumps(commit))

    def _load(
        self, segment: _DataSegment, matching: DataFrame | None = None
    ) -> DataFrame:
        folder = f"{self.path}/data/{segment.folder}"
        schema = StructType.fromJson(segment.schema)
        if (
            matching is not None
            and segment.buckets
            and set(matching.columns) == set(self._lookup)
        ):
            return lookup_bucketed(
                matching.select(*self._lookup), folder, schema, segment.buckets
            )
        df = self.spark.read.schema(schema).parquet(folder)
        if matching is None:
            return df
        return df.join(matching, matching.columns, "left_semi").select(*df.columns)


def _drop_tombstones(changes: DataFrame) -> DataFrame:
    return changes.filter("NOT _deleted").drop("_deleted")
