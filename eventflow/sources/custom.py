"""Custom sources: ingest records from a caller-supplied reader over splits.

:func:`make_split_source` turns three caller functions into a Spark Python data
source usable in batch (``spark.read``) and streaming (``spark.readStream``):

* ``list_parts(options) -> list of str``: names of the parts available now, such as files;
* ``split_parts(options, parts) -> list``: the splits of these parts, one task each;
* ``read_split(options, split) -> iterator of Arrow record batches``.

A part must not change once it is listed.  A stream's offset holds the names of the
parts read so far: every micro-batch reads the parts that are new since the last
committed offset, whatever their names, so a query restarted from its checkpoint
resumes exactly where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import TYPE_CHECKING, Any

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

if TYPE_CHECKING:
    import pyarrow as pa
    from pyarrow.fs import FileSystem


def make_split_source(name: str, schema: str,
                      list_parts: Callable[[dict], list[str]],
                      split_parts: Callable[[dict, list[str]], list],
                      read_split: Callable[[dict, Any], Iterable[pa.RecordBatch]]) -> type:
    """Build a data source class named ``name`` from the caller's three functions."""

    class Splits:
        def __init__(self, options: dict, schema):
            self.options = options
            self.columns = schema

        def splits(self, parts: list[str]) -> list[InputPartition]:
            # Without any split, one empty task keeps the plan valid.
            return [InputPartition(x) for x in split_parts(self.options, parts)] or [InputPartition(None)]

        def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
            from pyspark.sql.pandas.types import to_arrow_schema

            wanted = to_arrow_schema(self.columns)
            if partition.value is not None:
                for batch in read_split(self.options, partition.value):
                    yield batch.select(wanted.names).cast(wanted)

    class SplitReader(Splits, DataSourceReader):
        def partitions(self):
            return self.splits(list_parts(self.options))

    class SplitStreamReader(Splits, DataSourceStreamReader):
        def initialOffset(self) -> dict:
            return {"parts": []}

        def latestOffset(self) -> dict:
            return {"parts": sorted(list_parts(self.options))}

        def partitions(self, start: dict, end: dict):
            return self.splits(sorted(set(end["parts"]) - set(start["parts"])))

        def commit(self, end: dict) -> None:
            return None

    class SplitSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return schema

        def reader(self, schema):
            return SplitReader(self.options, schema)

        def streamReader(self, schema):
            return SplitStreamReader(self.options, schema)

    SplitSource.__name__ = f"SplitSource_{name}"
    return SplitSource


def open_store(path: str) -> tuple[FileSystem, str]:
    """File system of a path or URI, and the path in it; raises if Python can't reach the store."""
    from pyarrow.fs import FileSystem, LocalFileSystem

    from eventflow.session import local_path

    path = local_path(path)
    return FileSystem.from_uri(path) if "://" in path else (LocalFileSystem(), path)


def parquet_files(options: dict) -> list[str]:
    """Part files of the parquet table at option ``path``, which is a file or a folder."""
    from pyarrow.fs import FileSelector, FileType

    store, path = open_store(options["path"])
    if store.get_file_info(path).type == FileType.File:
        return [path]
    found = store.get_file_info(FileSelector(path, recursive=True))
    return sorted(x.path for x in found if x.type == FileType.File
                  and not any(p.startswith(("_", ".")) for p in x.path[len(path):].split("/")))


def parquet_row_groups(options: dict, files: list[str]) -> list[tuple[str, int]]:
    """(file, number) of every row group, from the footers."""
    import pyarrow.parquet as pq

    store, _ = open_store(options["path"])
    with ThreadPoolExecutor(16) as pool:
        counts = pool.map(lambda x: pq.read_metadata(x, filesystem=store).num_row_groups, files)
        return [(x, i) for x, n in zip(files, counts, strict=True) for i in range(n)]


def parquet_batches(options: dict, split: tuple[str, int]) -> Iterator[pa.RecordBatch]:
    """Rows of one row group, columns from option ``columns``."""
    import pyarrow.parquet as pq

    store, _ = open_store(options["path"])
    file, group = split
    with pq.ParquetFile(file, filesystem=store) as table:
        yield from table.iter_batches(row_groups=[group], columns=options["columns"].split(","))
