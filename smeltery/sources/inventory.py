"""Distributed file listing for stores that do not provide an inventory report.

Spark's file sources skip markers such as ``_SUCCESS`` and collect all paths on the driver. Here the
executors traverse the directories in parallel, level by level, using PyArrow's file systems.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from smeltery.locations import Location, open_store
from smeltery.runtime import ship_library, create_small_df, repartition_for_fanout
from smeltery.sources.listing import LISTING_TYPES
from smeltery.tables import ddl

# Fan out over layer, table and batch. Each directory at this depth is listed recursively by one task.
SHARED_LEVELS = 3

_ENTRY_TYPES = {**LISTING_TYPES, "is_folder": "boolean"}


def list_store(
    spark: SparkSession,
    store: str,
    shared_levels: int = SHARED_LEVELS,
    folders: Sequence[str] = ("",),
) -> DataFrame:
    """Recursively list all files in a store, or in the given ``folders``, including hidden files."""
    ship_library(spark)
    root = Location(spark, store).absolute_uri()
    entries = create_small_df(
        spark, _ENTRY_TYPES, [(folder, 0, None, True) for folder in folders]
    )
    for _ in range(shared_levels):
        entries = repartition_for_fanout(
            _expand_folders(entries, root, recursive=False), "path"
        )
    return (
        _expand_folders(entries, root, recursive=True)
        .filter("NOT is_folder")
        .drop("is_folder")
    )


def _expand_folders(entries: DataFrame, root: str, recursive: bool) -> DataFrame:
    """Replace each directory in ``entries`` with its contents."""
    schema = pa.schema(
        zip(
            _ENTRY_TYPES,
            (pa.string(), pa.int64(), pa.timestamp("us"), pa.bool_()),
            strict=True,
        )
    )

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = open_store(root)
        for batch in batches:
            yield batch.filter(
                [not is_folder for is_folder in batch["is_folder"].to_pylist()]
            )
            for folder in batch["path"].filter(batch["is_folder"]).to_pylist():
                # A subdirectory, such as a running job's temporary directory, may have been deleted by now.
                infos = store.get_file_info(
                    fs.FileSelector(
                        folder, allow_not_found=bool(folder), recursive=recursive
                    )
                )
                rows = [
                    (
                        info.path,
                        info.size,
                        info.mtime,
                        info.type == fs.FileType.Directory,
                    )
                    for info in infos
                ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(schema))
                )

    return entries.mapInArrow(list_folders, ddl(_ENTRY_TYPES))
