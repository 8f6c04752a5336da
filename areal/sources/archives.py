"""Read ZIP archives from a binary column, reporting errors as statuses instead of raising."""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Exceptions raised when extracting corrupt, encrypted or unsupported archives.
ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_MEMBER_COLUMNS = ("member_name", "status", "body")


def open_zip(body: bytes | None) -> zipfile.ZipFile | None:
    """Open a ZIP archive, or return None if its central directory is incomplete or unreadable.

    Member names are decoded as UTF-8, falling back to CP437.
    """
    for encoding in ("utf-8", "cp437"):
        try:
            return zipfile.ZipFile(io.BytesIO(body or b""), metadata_encoding=encoding)
        except ZIP_ERRORS:
            continue
    return None


def extract_text_members(archives: DataFrame) -> DataFrame:
    """Extract each archive into one row per file, with `member_name`, `status` and a text `body`.

    The status is `ok`, `damaged` or `bad_encoding`; only `ok` rows have a body. For duplicate
    names, the last entry is kept. An archive without files yields one row with a null name and
    the status `no_members`, or `bad_archive` if it cannot be opened.
    """
    passthrough_schema = archives.drop("body").schema

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns("body")
            for index, body in enumerate(batch["body"]):
                for member in _iter_members(body.as_py()):
                    arrays = [pa.array([value], pa.string()) for value in member]
                    names = [*passthrough.column_names, *_MEMBER_COLUMNS]
                    yield pa.record_batch(
                        [*passthrough.slice(index, 1).columns, *arrays], names
                    )

    member_schema = StructType.fromDDL(
        ", ".join(f"{name} string" for name in _MEMBER_COLUMNS)
    )
    return archives.mapInArrow(
        extract_batches, StructType([*passthrough_schema, *member_schema])
    )


def _iter_members(body: bytes | None) -> Iterator[tuple[str | None, str, str | None]]:
    archive = open_zip(body)
    infos = archive.infolist() if archive else []
    entries = {
        entry.orig_filename: entry for entry in infos if entry.orig_filename[-1:] != "/"
    }
    if not entries:
        yield None, "no_members" if archive else "bad_archive", None
    for name, entry in entries.items():
        try:
            yield name, "ok", archive.read(entry).decode("utf-8-sig")
        except UnicodeDecodeError:
            yield name, "bad_encoding", None
        except ZIP_ERRORS:
            yield name, "damaged", None
