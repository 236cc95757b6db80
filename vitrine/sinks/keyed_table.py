"""Parquet tables with upserts by key."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, max_by

from vitrine import storage
from vitrine.operators.lookup import Dimension
from vitrine.operators.running import Aggregate

# Number of segments at the same level that triggers compaction into one.
COMPACTION_FAN_IN = 4
VERSION_AGGREGATES = {"first_version": F.min, "version": F.max}


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that exposes one row per ``key``.

    An upsert writes its rows to a new segment (a Parquet directory), then commits a versioned manifest listing
    the active segments. Tiered compaction leaves at most thirty segments after a million upserts, and the table
    directory is never listed. Reads take the latest write for each key, which makes upserts idempotent.
    ``merge`` maps columns to aggregates that combine their writes instead; these must also be
    idempotent, like ``min`` and ``max``.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    merge: Mapping[str, Aggregate] = field(default_factory=dict)
    read_version: int | None = None

    def create(self) -> None:
        """Create the table if it does not exist."""
        storage.make_dirs(self.spark, self.path)

    def version(self) -> int:
        """Return the latest manifest version, which increases with every upsert, or 0 if there is none."""

        def is_manifest_missing(version: int) -> bool:
            return not storage.exists(self.spark, self._note(version))

        upper_bound = 1
        while not is_manifest_missing(upper_bound):
            upper_bound *= 16
        return bisect_left(range(1, upper_bound), True, key=is_manifest_missing)

    def as_of_now(self) -> "KeyedTable":
        """Return a snapshot for read-only use, pinned to one version and unaffected by later writes."""
        return (
            replace(self, read_version=self.version())
            if self.read_version is None
            else self
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert ``df``, replacing existing rows with the same key. Keys in ``df`` must be unique."""
        levels = self._add(
            df.withColumns(dict.fromkeys(VERSION_AGGREGATES, lit(self.version() + 1))),
            age=0,
        )
        level = 0
        while (
            len(
                candidates := [
                    segment for segment in levels if levels[segment] == level
                ]
            )
            >= COMPACTION_FAN_IN
        ):
            level += 1
            levels = self._merge(candidates, level)

    def writes(self) -> DataFrame:
        """Return all rows in the active segments with their ``version``, including superseded rows."""
        return self._scan(self._folders()).drop("first_version")

    def read(self, with_versions: bool = False) -> DataFrame:
        """Return the current rows, optionally with the ``first_version`` and latest ``version`` that wrote each.

        Filters on the key are pushed down to the files, which are sorted by key.
        """
        segments = self._folders()
        df = (
            self._scan(segments)
            if len(segments) < 2
            else self._latest(self._scan(segments))
        )
        return df if with_versions else df.drop(*VERSION_AGGREGATES)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in ``df``, filtering before the shuffle."""
        lookup_keys = Dimension(df.select(*self.key).distinct(), self.key)
        stored_df = self._scan([] if lookup_keys.is_empty else self._folders())
        return self._latest(lookup_keys.listed_among(stored_df)).drop(
            *VERSION_AGGREGATES
        )

    def first_rows(self, limit: int, descending: bool = False) -> DataFrame:
        """Return the first ``limit`` current rows in ascending or descending key order, without a shuffle.

        A recent segment provides a bound on the key range, so the scan skips most of the older, larger segments.
        """
        segments = self._folders()
        leading_key = col(self.key[0])
        sort_order = [desc(name) if descending else asc(name) for name in self.key]
        df = self._scan(segments)
        for segment in sorted(reversed(segments), key=segments.get)[:-1]:
            keys = (
                self._scan([segment])
                .orderBy(*sort_order)
                .select(leading_key)
                .head(limit)
            )
            if len(keys) == limit > 0:
                df = df.filter(
                    leading_key >= keys[-1][0]
                    if descending
                    else leading_key <= keys[-1][0]
                )
                break
        if len(segments) > 1:
            df = self._latest(df.orderBy(*sort_order).limit(limit * len(segments)))
        return df.orderBy(*sort_order).limit(limit).drop(*VERSION_AGGREGATES)

    def compact(self) -> list[str]:
        """Compact all active segments into one so that reads need no shuffle. Return the replaced paths."""
        segments = self._folders()
        if len(segments) < 2:
            return []
        self._merge(list(segments), max(segments.values()))
        return [f"{self.path}/{segment}" for segment in segments]

    def unused_folders(self) -> list[str]:
        """Return the paths of unreferenced segments, which can be deleted once in-flight reads and writes finish."""
        all_segments = storage.list_matches(self.spark, self.path, "rows/*")
        return [
            f"{self.path}/{segment}"
            for segment in sorted(set(all_segments).difference(self._folders()))
        ]

    def _note(self, version: int) -> str:
        return f"{self.path}/versions/{version}.json"

    def _folders(self, version: int | None = None) -> dict[str, int]:
        """Map each segment in ``version`` (by default the read version) to its compaction level."""
        version = self.as_of_now().read_version if version is None else version
        return (
            json.loads(storage.read_text(self.spark, self._note(version)))
            if version
            else {}
        )

    def _scan(self, segments: Iterable[str]) -> DataFrame:
        paths = [storage.escape_glob(f"{self.path}/{segment}") for segment in segments]
        return self.spark.read.schema(
            f"{self.schema}, first_version bigint, version bigint"
        ).parquet(*paths)

    def _latest(self, df: DataFrame) -> DataFrame:
        def merge_column(name: str) -> Column:
            aggregate = {**self.merge, **VERSION_AGGREGATES}.get(name)
            return (aggregate(name) if aggregate else max_by(name, "version")).alias(
                name
            )

        return df.groupBy(*self.key).agg(
            *(merge_column(name) for name in df.columns if name not in self.key)
        )

    def _merge(self, segments: Sequence[str], age: int) -> dict[str, int]:
        return self._add(
            self._latest(self._scan(segments).repartitionByRange(*self.key)),
            age,
            replacing=segments,
        )

    def _add(
        self, df: DataFrame, age: int, replacing: Sequence[str] = ()
    ) -> dict[str, int]:
        """Write a segment at compaction level ``age``; only then read the latest manifest and commit the next one."""
        segment = f"rows/{uuid.uuid4().hex}"
        df.to(self._scan([]).schema).sortWithinPartitions(*self.key).write.parquet(
            f"{self.path}/{segment}"
        )
        version = self.version()
        levels = {
            name: level
            for name, level in self._folders(version).items()
            if name not in replacing
        } | {segment: age}
        storage.write_text(self.spark, self._note(version + 1), json.dumps(levels))
        return levels
