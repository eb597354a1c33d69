"""Read and write WACZ web archive packages (ZIP files) with Spark.

A package holds WARC files under `archive/`, stored without ZIP compression, and CDXJ indexes under
`indexes/`. Reading takes three steps, each returning a DataFrame that can be filtered before the
next: `list_package_members`, `read_index_entries` and `read_records`. Packages are read in place
without extraction, using range reads for the requested records. Tasks open packages through
PyArrow's file systems.
"""

import gzip
import hashlib
import json
import posixpath
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, groupby, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    make_dt_interval,
    make_valid_utf8,
    regexp_replace,
    sha1,
    struct,
    unhex,
    unix_seconds,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barflow.llm.texts import BATCH_SLICE_BYTES, map_texts, slice_batches
from barflow.llm.warc import RESPONSE, REVISIT, Record, base32, target_uri
from barflow.llm.zip_directory import STORED, Member, list_members, read_range
from barflow.operators.joins import join_lookup
from barflow.sources.folders import join_path, qualify_path, write_new_table

PACKAGE_BYTES = 2**28
# Limit the records per package, because its index is sorted in memory.
PACKAGE_RECORDS = 100_000
# A package's records are partitioned across tasks in byte ranges of this size.
RANGE_BYTES = 2**20

_ROWS_PER_BATCH = 4096
_MAX_READ_GAP_BYTES = 2**16
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_WARC_NAME = "data.warc.gz"
_PAGES_HEADER = {"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}
_RECORD_SCHEMA = (
    "record_type string, page_id long, url string, date string, payload binary,"
    " payload_bytes long, payload_digest string, refers_to long, package string, offset long"
)


def find_packages(
    spark: SparkSession, folder: str, glob_pattern: str = "*.{wacz,zip}"
) -> DataFrame:
    """Recursively list the `package` paths under `folder` without reading file contents."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=glob_pattern, recursiveFileLookup=True
    )
    return reader.load(folder).select(col("path").alias("package"))


def list_package_members(packages: DataFrame) -> DataFrame:
    """List the ZIP members of each `package`: `name`, compression `method`, `offset` and `size`."""

    def read_members(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            with _open_package(row["package"]) as file:
                yield from (row | vars(member) for member in list_members(file))

    packages = _repartition_for_io(
        packages.select("package").dropna(), "package"
    ).distinct()
    schema = "package string, name string, method int, offset long, size long"
    return _flat_map(packages, read_members, schema)


def read_index_entries(members: DataFrame) -> DataFrame:
    """Read the CDXJ index entries, with the `offset` and `length` of each record in its `package`.

    The job fails if an entry's WARC file is missing from the package, is ZIP-compressed, or is too
    short to contain the record. It also fails if a package has WARC files but no index.
    """

    def read_entries(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            with _open_package(row["package"]) as file:
                entries = _parse_indexes(
                    file, [Member(**member) for member in row["members"]]
                )
                yield from ({"package": row["package"]} | entry for entry in entries)

    directories = members.where(col("name").rlike("^(archive|indexes)/."))
    directories = (
        _repartition_for_io(directories, "package")
        .groupBy("package")
        .agg(collect_list(struct("name", "method", "offset", "size")).alias("members"))
    )
    schema = "package string, url string, timestamp string, mime string, offset long, length long"
    return _flat_map(directories, read_entries, schema)


def read_records(entries: DataFrame) -> DataFrame:
    """Read the `warc.Record` for each index entry, with its `package` and `offset`.

    Large packages are split across tasks, and reads of nearby records are coalesced. Revisits have
    a null `payload`. A corrupt record fails the job with an error that names its package.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, batch_bytes = [], 0
        for package, package_entries in groupby(
            _rows(batches), key=lambda row: row["package"]
        ):
            with _open_package(package) as file:
                for offset, data in _read_ranges(file, package_entries):
                    record = Record.from_bytes(data)
                    records.append(
                        vars(record) | {"package": package, "offset": offset}
                    )
                    batch_bytes += len(data) + len(record.payload or b"")
                    if batch_bytes >= BATCH_SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    ranges = entries.select("package", "offset", "length")
    ranges = _repartition_for_io(ranges, "package", floor(col("offset") / RANGE_BYTES))
    return ranges.sortWithinPartitions("package", "offset").mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def write_packages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    time_column: str | None = None,
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Write pages (`page_id`, `url`, `html`) to WACZ packages in `folder` and return the manifest.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id becomes the response record and the others become revisits. Null HTML becomes an empty
    payload, a null URL becomes about:blank, and a page with a null id is always a response.
    Duplicate rows each get a record. Record dates come from `time_column`, defaulting to the Unix
    epoch; timestamps without a time zone are treated as UTC.

    Each task attempt writes its own files, and Spark commits a `manifest` table listing each
    `package` and its `records` count. Failed or retried tasks can leave orphan files that are not
    in the manifest, so readers should take their package list from it.
    """
    packages_folder = qualify_path(pages.sparkSession, join_path(folder, "packages"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = map(_build_record, _rows(slice_batches(batches, "payload")))
        for first_record in records:
            package = f"{packages_folder}/{uuid.uuid4().hex}.wacz"
            num_records = _write_package(
                package, chain([first_record], records), package_bytes
            )
            yield pa.record_batch({"package": [package], "records": [num_records]})

    captures = _with_revisit_references(
        _prepare_captures(pages, time_column), min_revisit_bytes
    )
    return write_new_table(
        map_texts(captures, write_partition, "package string, records long"),
        folder,
        "manifest",
    )


def _prepare_captures(pages: DataFrame, time_column: str | None) -> DataFrame:
    timestamp = col(time_column) if time_column else lit(None)
    if pages.select(timestamp).dtypes[0][1] == "timestamp":
        since_epoch = make_dt_interval(secs=unix_seconds(timestamp))
        timestamp = lit("1970-01-01").cast("timestamp_ntz") + since_epoch
    date = regexp_replace(
        timestamp.cast("timestamp_ntz").cast("string"), r" (.{8}).*", "T$1Z"
    )
    payload = coalesce(col("html").cast("binary"), lit(b""))
    return pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        coalesce(date, lit("1970-01-01T00:00:00Z")).alias("date"),
        payload.alias("payload"),
        unhex(sha1(payload)).alias("digest"),
    )


def _with_revisit_references(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `refers_to` for duplicate payloads. Finding duplicates shuffles only digests and ids."""
    responses = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response"), F.min("page_id").alias("first"))
        .where(col("first") < col("response"))
        .drop("first")
    )
    refers_to = when(col("page_id") < col("response"), col("response"))
    joined_df = join_lookup(captures, responses, ["digest"], "left")
    return joined_df.select(*captures.columns, refers_to.alias("refers_to"))


def _build_record(capture: dict) -> Record:
    is_revisit = capture["refers_to"] is not None
    return Record(
        record_type=REVISIT if is_revisit else RESPONSE,
        page_id=capture["page_id"],
        url=target_uri(capture["url"]),
        date=capture["date"],
        payload=None if is_revisit else capture["payload"],
        payload_bytes=len(capture["payload"]),
        payload_digest=base32(capture["digest"]),
        refers_to=capture["refers_to"],
    )


def _write_package(package: str, records: Iterable[Record], max_bytes: int) -> int:
    """Stream records to a new package until it hits the size or record limit; return the count."""
    file_system, path = _locate(package)
    file_system.create_dir(posixpath.dirname(path))
    index_lines = []
    pages = [_PAGES_HEADER]
    size = 0
    checksum = hashlib.sha256()
    with (
        file_system.open_output_stream(path, buffer_size=RANGE_BYTES) as stream,
        zipfile.ZipFile(stream, "w") as zip_file,
    ):
        with zip_file.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as archive:
            for record in records:
                data = record.to_bytes()
                archive.write(data)
                checksum.update(data)
                index_lines.append(record.index_line(_WARC_NAME, size, len(data)))
                pages.append({"url": record.url, "ts": record.date})
                size += len(data)
                if size >= max_bytes or len(index_lines) >= PACKAGE_RECORDS:
                    break
        resources = [
            _resource_descriptor(f"archive/{_WARC_NAME}", size, checksum.hexdigest())
        ]
        metadata_files = {
            "indexes/index.cdxj": "".join(sorted(index_lines)).encode(),
            "pages/pages.jsonl": "".join(
                f"{json.dumps(page)}\n" for page in pages
            ).encode(),
        }
        for name, content in metadata_files.items():
            zip_file.writestr(name, content, zipfile.ZIP_DEFLATED, compresslevel=1)
            resources.append(
                _resource_descriptor(
                    name, len(content), hashlib.sha256(content).hexdigest()
                )
            )
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        zip_file.writestr("datapackage.json", json.dumps(descriptor))
    return len(index_lines)


def _resource_descriptor(path: str, size: int, sha256: str) -> dict:
    name = posixpath.basename(path)
    return {"name": name, "path": path, "bytes": size, "hash": f"sha256:{sha256}"}


def _parse_indexes(file: pa.NativeFile, members: list[Member]) -> Iterator[dict]:
    archives = {
        member.name: member for member in members if member.name.startswith("archive/")
    }
    indexes = [
        member
        for member in members
        if member.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
    ]
    if archives and not indexes:
        raise ValueError("the package has no index")
    for line in chain.from_iterable(_read_lines(file, index) for index in indexes):
        if not line.strip() or line.startswith(b"!"):
            continue
        _, timestamp, metadata = line.decode().split(" ", 2)
        metadata = json.loads(metadata)
        offset = int(metadata["offset"])
        length = int(metadata["length"])
        archive = archives.get(
            f"archive/{metadata['filename'].removeprefix('archive/')}"
        )
        if (
            not archive
            or archive.method != STORED
            or not 0 <= offset <= archive.size - length
        ):
            raise ValueError(
                f"no stored {metadata['filename']} has {length} bytes at {offset}"
            )
        yield {
            "url": metadata.get("url"),
            "timestamp": timestamp,
            "mime": metadata.get("mime"),
            "offset": archive.offset + offset,
            "length": length,
        }


def _read_lines(file: pa.NativeFile, index: Member) -> Iterator[bytes]:
    chunks, partial_line = index.chunks(file), b""
    for chunk in _decompress_gzip(chunks) if index.name.endswith(".gz") else chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _decompress_gzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a gzipped index, which may consist of multiple concatenated gzip members."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(_GZIP_WINDOW)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if decompressor and not decompressor.eof:
        raise ValueError("the index is cut off")


def _read_ranges(
    file: pa.NativeFile, entries: Iterable[dict]
) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and bytes of each entry, coalescing nearby ranges into a single read."""
    pending_ranges, start, end = [], 0, 0
    for entry in chain(entries, [None]):
        if pending_ranges and (
            entry is None
            or entry["offset"] > min(end + _MAX_READ_GAP_BYTES, start + RANGE_BYTES)
        ):
            data = read_range(file, start, end - start)
            yield from (
                (offset, data[offset - start : offset - start + length])
                for offset, length in pending_ranges
            )
            pending_ranges = []
        if entry is not None:
            if not pending_ranges:
                start = end = entry["offset"]
            pending_ranges.append((entry["offset"], entry["length"]))
            end = max(end, entry["offset"] + entry["length"])


def _repartition_for_io(df: DataFrame, *keys) -> DataFrame:
    """Repartition to an explicit count so AQE does not coalesce small but I/O-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _flat_map(df: DataFrame, func, schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(_rows(batches))
        while batch_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _locate(package: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to a PyArrow file system and path.

    Hadoop paths are unescaped and use `s3a:` for S3; PyArrow expects an encoded URI with `s3:`.
    """
    uri = re.sub("^s3a:", "s3:", quote(package, safe="/:@"))
    return FileSystem.from_uri(package if package.startswith("/") else uri)


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    file_system, path = _locate(package)
    with file_system.open_input_file(path) as file:
        try:
            yield file
        except (ValueError, KeyError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{package}: {error}") from error
