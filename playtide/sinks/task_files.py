"""Small Parquet files that tasks write directly to a shared folder, bypassing Spark's commit protocol."""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyarrow.parquet import ParquetWriter


@contextmanager
def recording(
    uri: str, name: str | None = None
) -> Iterator[Callable[[pa.RecordBatch], None]]:
    """Yield a function that writes record batches to a Parquet file under `uri`.

    The file becomes visible only once complete, and is not created if no batches are written.
    """
    file_system, folder = _resolve_uri(uri)
    file_id, writer = uuid.uuid4().hex, None
    with ExitStack() as stack:

        def write_batch(batch: pa.RecordBatch) -> None:
            nonlocal writer
            if writer is None:
                file_system.create_dir(folder)
                temp_file_writer = ParquetWriter(
                    f"{folder}/.{file_id}", batch.schema, filesystem=file_system
                )
                writer = stack.enter_context(temp_file_writer)
            writer.write_batch(batch)

        yield write_batch
    if writer is not None:
        file_system.move(f"{folder}/.{file_id}", f"{folder}/{name or file_id}.parquet")


def is_recorded(uri: str, name: str) -> bool:
    file_system, folder = _resolve_uri(uri)
    return file_system.get_file_info(f"{folder}/{name}.parquet").type == FileType.File


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a file system and path.

    Paths without a scheme are rejected because they would point to each executor's local disk.
    """
    if uri.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/+", "/", uri)
    if "://" not in uri:
        raise ValueError(f"{uri} names no file system; use Folder.uri.")
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
