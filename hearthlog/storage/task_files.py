"""File I/O for Python workers, which cannot access Hadoop file systems through the JVM."""

import posixpath
from codecs import BOM_UTF8
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.storage.files import FileSystem

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path from ``FileSystem.absolute`` to an Arrow file system and a path within it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@=')}"
    )


@contextmanager
def whole_file(store: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and move it to ``path`` on success. Safe for concurrent task attempts."""
    temp_path = f"{posixpath.dirname(path)}/.{uuid4().hex}.draft"
    store.create_dir(posixpath.dirname(path))
    with store.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    ) as file:
        yield file
    store.move(temp_path, path)


def write_lines(lines_df: DataFrame, folder: str) -> None:
    """Write each ``line`` to its ``path``, relative to ``folder``. Rows for the same file must be contiguous.

    Tasks move their own files into place, avoiding a job commit whose duration grows with the file count. Retrying a
    task or the whole call overwrites the same files.
    """
    hadoop_fs = FileSystem(lines_df.sparkSession, folder)
    hadoop_fs.make_folder(folder)
    output_uri = hadoop_fs.absolute(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = open_store(output_uri)
        for path, chunks in groupby(_join_lines_by_path(batches), itemgetter(0)):
            with whole_file(arrow_fs, f"{root}/{path}") as file:
                for index, (_, chunk) in enumerate(chunks):
                    if index == 0 and chunk.startswith(BOM_UTF8):
                        # Readers strip one leading BOM, so write an extra one to preserve the BOM in the data.
                        file.write(BOM_UTF8)
                    file.write(chunk)
        yield from ()

    encoded_df = lines_df.select(
        "path", F.concat("line", F.lit("\n")).cast("binary").alias("line")
    )
    encoded_df.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()


def _join_lines_by_path(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    """Concatenate consecutive lines with the same path in each batch, yielding ``(path, chunk)`` pairs."""
    for batch in batches:
        runs = pc.run_end_encode(batch["path"])
        lines_by_run = pa.ListArray.from_arrays(
            [0, *runs.run_ends.to_pylist()], batch["line"].cast(pa.binary())
        )
        yield from zip(
            runs.values.to_pylist(), pc.binary_join(lines_by_run, b"").to_pylist()
        )
