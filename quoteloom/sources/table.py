"""A Parquet table with atomic partition overwrites.

Plain Parquet has no DELETE or MERGE. Overwriting partitions in place loses rows if a job fails between
removing the old files and moving the new ones in, and it cannot empty a partition. Instead, each write goes
to a new folder and then commits a small index that maps each logical partition (a day or an hour, called a
*slice* in the API) to its folders. Readers always see a consistent snapshot, unaffected partitions keep
their files, and no file is ever overwritten or deleted::

    prices/data/0000000002-9f3c1a7e/_shelf=602/part-*.parquet
    prices/index/0000000002.json

Concurrent writers are not supported. A write fails if its version has already been committed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quoteloom.functions.numbers import clip, floor_div
from quoteloom.functions.times import HOUR
from quoteloom.sources.files import Folder
from quoteloom.sources.landed import empty_dataframe

# Adjacent partitions share a directory, so a long, low-volume history does not produce one small file per day.
SLICES_PER_SHELF = 128
# A partition spread over more folders than this is eligible for compaction.
MAX_FOLDERS_PER_SLICE = 16

_HOURS_TO_2100 = 1_139_568
_VERSION_STEP = 1 << 32


def hour_partition(seconds: Column | str) -> Column:
    """Return the hourly partition key. Out-of-range timestamps are clamped to bound the index size."""
    return clip(floor_div(seconds, HOUR), -1, _HOURS_TO_2100)


@dataclass(frozen=True)
class _Index:
    version: int = 0
    folders: dict[int, list[str]] = field(default_factory=dict)
    last_id: int | None = None
    last_batch: int | None = None

    def holds_batch(self, batch_id: int | None) -> bool:
        if batch_id is None or self.last_batch is None:
            return False
        if batch_id < self.last_batch:
            raise RuntimeError(
                f"The table is at batch {self.last_batch} but the stream is at {batch_id}: "
                "its checkpoint does not belong to this table."
            )
        return batch_id == self.last_batch


class Table:
    """A table stored at ``path`` and partitioned by the integer expression ``slice_by``.

    Write methods return the number of rows written. When given a ``batch_id``, they skip a micro-batch
    that is already committed, which gives ``foreachBatch`` exactly-once semantics.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        slice_by: Column,
        id_column: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.slice_by = slice_by
        self._id_column = id_column
        self.folder = Folder(spark, path)
        self._seen = _Index()
        self.path = self.folder.path

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (all by default). Later writes do not affect the result."""
        return self._scan(self._index(), partitions)

    def slices(self) -> list[int]:
        """Return the keys of all non-empty partitions."""
        return sorted(self._index().folders)

    def slices_touched_by(
        self, rows: DataFrame, slice_by: Column | None = None
    ) -> list[int]:
        """Return the keys of the existing partitions that ``rows`` map to."""
        existing_keys = self.slices()
        if not existing_keys:
            return []
        incoming_keys = rows.agg(
            F.collect_set(self.slice_by if slice_by is None else slice_by)
        ).collect()[0][0]
        return sorted(set(existing_keys).intersection(incoming_keys))

    def last_id(self) -> int | None:
        """Return the highest value ever written to the ID column."""
        return self._index().last_id

    def holds_batch(self, batch_id: int) -> bool:
        return self._index().holds_batch(batch_id)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> int:
        return self.rewrite([], lambda _: rows, batch_id)

    def replace_all(self, rows: DataFrame) -> int:
        return self.rewrite(self.slices(), lambda _: rows)

    def rewrite(
        self,
        partitions: Iterable[int],
        transform: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> int:
        """Overwrite ``partitions`` by applying ``transform`` to their rows. Output for other partitions is appended."""
        index = self._index()
        if index.holds_batch(batch_id):
            return 0
        replaced_keys = index.folders.keys() & set(partitions)
        version = index.version + 1
        folder = f"{version:010d}-{uuid.uuid4().hex[:8]}"
        metrics = self._write(
            transform(self._scan(index, replaced_keys)), version, folder
        )
        if metrics["unplaced"]:
            raise ValueError(
                f"{metrics['unplaced']} rows for {self.path} have no time or no id"
            )
        if not replaced_keys and not metrics["rows"]:
            return 0

        folders = {
            key: names
            for key, names in index.folders.items()
            if key not in replaced_keys
        }
        for key in metrics["slices"]:
            folders[key] = [*folders.get(key, []), folder]
        last_id = max(
            (
                value
                for value in (index.last_id, metrics["last_id"])
                if value is not None
            ),
            default=None,
        )
        new_index = _Index(
            version,
            folders,
            last_id,
            index.last_batch if batch_id is None else batch_id,
        )
        self.folder.publish_text(
            _index_file_path(version), json.dumps(asdict(new_index))
        )
        self._seen = new_index
        return metrics["rows"]

    def merge_small_files(
        self,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        even_current: bool = False,
    ) -> None:
        """Compact fragmented partitions, skipping those in the latest write unless ``even_current`` is set."""
        index = self._index()
        fragmented_keys = [
            key
            for key, names in index.folders.items()
            if len(names) > MAX_FOLDERS_PER_SLICE
            and (even_current or _parse_version(names[-1]) < index.version)
        ]
        if fragmented_keys:
            self.rewrite(fragmented_keys, merge_fn)

    def obsolete_paths(self) -> list[str]:
        """List unreferenced data folders and old index files for a retention policy to remove."""
        index = self._index()
        referenced = {name for names in index.folders.values() for name in names}
        unreferenced = [
            name for name in self.folder.names("data/*-*") if name not in referenced
        ]
        return [
            *(
                f"{self.path}/data/{name}"
                for name in unreferenced
                if _parse_version(name) <= index.version
            ),
            *(
                f"{self.path}/index/{name}"
                for name in self.folder.names("index/*.json")[:-1]
            ),
        ]

    def _index(self) -> _Index:
        """Return the current index, listing the index folder only if the cached copy is stale."""
        cached_version = self._seen.version
        if self.folder.has(_index_file_path(cached_version + 1)) or not self.folder.has(
            _index_file_path(cached_version)
        ):
            if name := self.folder.last_name("index/*.json"):
                metadata = json.loads(self.folder.read_text(f"index/{name}"))
                folders = {
                    int(key): names for key, names in metadata.pop("folders").items()
                }
                self._seen = _Index(folders=folders, **metadata)
        return self._seen

    def _scan(self, index: _Index, partitions: Iterable[int] | None) -> DataFrame:
        selected_keys = (
            index.folders.keys()
            if partitions is None
            else index.folders.keys() & set(partitions)
        )
        parts = [
            (name, key) for key in sorted(selected_keys) for name in index.folders[key]
        ]
        if not parts:
            return empty_dataframe(self.spark, self.schema)
        paths = {
            f"{self.path}/data/{name}/_shelf={key // SLICES_PER_SHELF}"
            for name, key in parts
        }
        part_ids = ", ".join(
            str(_parse_version(name) * _VERSION_STEP + key) for name, key in parts
        )
        reader = self.spark.read.schema(
            StructType(list(self.schema)).add("_part", "long")
        )
        return (
            reader.parquet(*sorted(paths), recursiveFileLookup=True)
            .where(f"_part IN ({part_ids})")
            .drop("_part")
        )

    def _write(self, rows: DataFrame, version: int, folder: str) -> dict:
        """Write ``rows`` sorted by ``_part`` (version and partition) for data skipping, and return write metrics."""
        observation = Observation()
        row_id = F.col(self._id_column) if self._id_column else F.lit(0)
        (
            rows.select(*self.schema.names, self.slice_by.cast("long").alias("_slice"))
            .to(StructType(list(self.schema)).add("_slice", "long"))
            .hint("rebalance", "_slice")
            .observe(
                observation,
                F.count("*").alias("rows"),
                F.collect_set("_slice").alias("slices"),
                F.max(row_id).alias("last_id"),
                F.count_if(F.col("_slice").isNull() | row_id.isNull()).alias(
                    "unplaced"
                ),
            )
            .select(
                *self.schema.names,
                (F.col("_slice") + version * _VERSION_STEP).alias("_part"),
                floor_div("_slice", SLICES_PER_SHELF).alias("_shelf"),
            )
            .sortWithinPartitions("_shelf", "_part")
            .write.partitionBy("_shelf")
            .parquet(f"{self.path}/data/{folder}")
        )
        return observation.get


def _index_file_path(version: int) -> str:
    return f"index/{version:010d}.json"


def _parse_version(folder: str) -> int:
    return int(folder.partition("-")[0])
