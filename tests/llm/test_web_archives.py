"""Round-trip tests for WACZ packages using the barflow and stdlib readers. Pages are synthetic."""

import base64
import gzip
import hashlib
import io
import json
import zipfile
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barflow.llm import jobs, web_archives
from barflow.llm.warc import Record
from barflow.llm.web_archives import (
    find_packages,
    read_index_entries,
    list_package_members,
    read_records,
    write_packages,
)
from barflow.llm.zip_directory import list_members
from barflow.sources.tables import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, sample, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_all_records(packages_df):
    return read_records(read_index_entries(list_package_members(packages_df))).collect()


def build_zip(members: dict[str, bytes], deflated=(), comment=b"") -> bytes:
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        archive.comment = comment
        for name, content in members.items():
            archive.writestr(
                name, content, zipfile.ZIP_DEFLATED if name in deflated else None
            )
    return buffer.getvalue()


def make_third_party_members() -> dict[str, bytes]:
    """Build two uncompressed WARC files and a shared index, mimicking a third-party package."""
    members = {}
    index_lines = ['!meta 0 {"format": "cdxj"}']
    for name in ("a", "b"):
        record = f"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: 1\r\n\r\n{name}\r\n\r\n"
        members[f"archive/{name}.warc"] = f"not indexed{record}".encode()
        index_entry = {
            "url": name,
            "filename": f"{name}.warc",
            "offset": 11,
            "length": len(record),
        }
        index_lines.append(f"test,{name})/ 2024 {json.dumps(index_entry)}")
    return members | {"indexes/index.cdxj": "\n".join(index_lines).encode()}


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 700, 0])
def test_reads_members_of_standard_zip_and_zip64_files(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    members = {
        "first": b"1" * 1_000,
        "naïve/é": b"two",
        "empty": b"",
        "packed": b"ab" * 900_000,
    }
    data = build_zip(members, ["packed"], comment=b"PK\x05\x06" + b"x" * 30)
    assert (b"PK\x06\x06" in data) == (limit < 1_000)
    file = pa.BufferReader(data)
    assert {
        member.name: b"".join(member.chunks(file)) for member in list_members(file)
    } == members


@pytest.mark.parametrize(
    "data",
    [b"", b"PK\x05\x06", build_zip({"a": b"1"})[:-3], build_zip({"a": b"1"})[5:]],
)
def test_rejects_corrupt_zip_file(data):
    with pytest.raises(ValueError, match="ZIP"):
        list(list_members(pa.BufferReader(data)))


def test_rejects_corrupt_warc_record():
    record = Record(
        "response", 1, "u", "2024-01-01T00:00:00Z", b"text", 4, digest(b"text"), None
    )
    assert Record.from_bytes(record.to_bytes()) == record
    uncompressed = gzip.decompress(record.to_bytes())
    with pytest.raises(ValueError, match="digest"):
        Record.from_bytes(uncompressed.replace(b"\r\ntext", b"\r\ntest"))
    with pytest.raises(ValueError, match="whole"):
        Record.from_bytes(uncompressed[:-6])


def test_reads_only_coalesced_byte_ranges_of_requested_records():
    class ReadSpy(io.BytesIO):
        sizes = []

        def read(self, size):
            self.sizes.append(size)
            return super().read(size)

    file = pa.PythonFile(ReadSpy(bytes(range(256)) * 4_096), "r")
    entries = [{"offset": offset, "length": 2} for offset in (1, 5, 5, 512_000)]
    actual = list(web_archives._read_ranges(file, entries))
    assert actual == [(1, b"\1\2"), (5, b"\5\6"), (5, b"\5\6"), (512_000, b"\0\1")]
    assert ReadSpy.sizes == [6, 2]


def test_edge_case_pages_round_trip(spark, tmp_path, as_at_scale):
    rows = [
        *(
            (n, f"http://www.a.test/{n}", text)
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ),
        *((n, None, "copy") for n in range(100, 400)),
        *[(20, "http://a.test/é x\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n")]
        * 2,
        (None, "", "copy"),
    ]
    output_dir = tmp_path / "with space%20"
    pages_df = with_clashing_columns(create_local_df(spark, rows, PAGES_SCHEMA))
    packages_df = write_packages(pages_df, str(output_dir), package_bytes=20_000)
    (output_dir / "packages" / "left by a lost task.wacz").write_bytes(b"PK")
    actual = read_all_records(packages_df)
    assert len(actual) == len(rows) == packages_df.agg(F.sum("records")).first()[0]
    payloads = {page_id: (text or "").encode() for page_id, _, text in rows}
    revisits = {0: 1} | dict.fromkeys(range(100, 399), 399)
    for row in actual:
        payload = payloads[row.page_id]
        response_id = revisits.get(row.page_id)
        assert (row.payload_bytes, row.payload_digest) == (
            len(payload),
            digest(payload),
        )
        expected = (
            ("revisit", None, response_id)
            if response_id
            else ("response", payload, None)
        )
        assert (row.record_type, row.payload, row.refers_to) == expected
    assert {row.url for row in actual if row.page_id == 100} == {"about:blank"}

    record_count = 0
    for path in output_dir.glob(f"packages/{'?' * 32}.wacz"):
        with zipfile.ZipFile(path) as package:
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                content = package.read(resource["path"])
                assert (
                    resource["hash"] == f"sha256:{hashlib.sha256(content).hexdigest()}"
                )
            archive = gzip.decompress(package.read("archive/data.warc.gz"))
            record_count += archive.count(b"WARC-Record-ID")
    assert record_count == len(rows) and packages_df.count() > 1


@pytest.mark.parametrize(
    ("kind", "hour"), [("timestamp_ntz", "02"), ("timestamp", "07")]
)
def test_skips_deduplication_of_small_payloads_and_preserves_timestamps(
    spark, tmp_path, kind, hour
):
    fetched_at = datetime(2024, 1, 10, 2, 30, 5, 17)
    rows = [
        (n, "u", text, fetched_at) for n, text in enumerate(["ab", "ab", "abc", "abc"])
    ]
    pages_df = create_local_df(spark, rows, f"{PAGES_SCHEMA}, at timestamp_ntz")
    pages_df = pages_df.withColumn("at", col("at").cast(kind))
    actual = read_all_records(
        write_packages(pages_df, str(tmp_path), min_revisit_bytes=3, time_column="at")
    )
    assert {row.page_id: row.refers_to for row in actual} == {
        0: None,
        1: None,
        2: 3,
        3: None,
    }
    assert {row.date for row in actual} == {f"2024-01-10T{hour}:30:05Z"}


def test_reads_selected_records_from_third_party_package(spark, tmp_path):
    members = make_third_party_members()
    index_lines = members.pop("indexes/index.cdxj").splitlines(keepends=True)
    members["indexes/index.cdx.gz"] = b"".join(map(gzip.compress, index_lines))
    (tmp_path / "a crawl%20.wacz").write_bytes(build_zip(members))
    entries_df = read_index_entries(
        list_package_members(find_packages(spark, str(tmp_path)))
    )
    (row,) = read_records(entries_df.filter(col("url") == "b")).collect()
    assert (row.record_type, row.payload, row.page_id) == ("resource", b"b", None)


def test_rejects_deflated_warc_member(spark, tmp_path):
    (tmp_path / "crawl.zip").write_bytes(
        build_zip(make_third_party_members(), ["archive/b.warc"])
    )
    with pytest.raises(PythonException, match="crawl.zip: no stored b.warc"):
        read_all_records(find_packages(spark, str(tmp_path)))


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        read_all_records(
            write_packages(create_local_df(spark, [], PAGES_SCHEMA), str(tmp_path))
        )
        == []
    )


def test_archive_round_trip_job_on_sample_data(spark, samples):
    pages = sorted(sample(samples, "pages", "page_id", "html"))
    last_id_by_html = {html: page_id for page_id, html in pages}
    expected = [
        (page_id, len(html.encode()), digest(html.encode()))
        + (
            ("response", None)
            if last_id_by_html[html] == page_id
            else ("revisit", last_id_by_html[html])
        )
        for page_id, html in pages
    ]
    assert (
        sorted(map(tuple, jobs.archive_round_trip(spark, samples).collect()))
        == expected
    )
