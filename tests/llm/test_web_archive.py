"""Pages survive a round trip through WARC files, and the index finds them by URL and by site."""

import base64
import gzip
import hashlib
from email.parser import BytesHeaderParser
from itertools import takewhile

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from lotwash.llm import capture_index, task_files, web_archive
from lotwash.llm.capture_index import url_key
from lotwash.llm.web_archive import WebArchive
from lotwash.operators.columns import create_local_frame
from tests.compare import assert_same_rows
from tests.llm.corpora import with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"

# Made-up pages. One URL and one payload try to break out of their records.
LARGE, SMALL = "é" * 500, "x" * 999
EDGE_CASE_PAGES = [
    (1, "http://a.test/", LARGE),
    (2, "http://b.test/", LARGE),
    (3, "http://a.test/", LARGE),
    (3, "http://a.test/", LARGE),
    (None, "http://c.test/", LARGE),
    (4, None, SMALL),
    (-5, "", SMALL),
    (6, "http://ü.test/a b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\x00"),
    (7, "http://a.test/" + "long" * 2000, None),
    (8, "not a url", "<p>" * 1_000_000),
]
SITE_PAGES = [
    (
        i,
        f"https://{['www.', 'blog.', ''][i % 3]}site{i % 7}.test/p/{i % 40}?b=2&a=1",
        f"<p>{i}",
    )
    for i in range(100, 500)
]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("web archive")
    pages = with_conflicting_columns(
        create_local_frame(spark, EDGE_CASE_PAGES + SITE_PAGES, PAGES_SCHEMA)
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(web_archive, "FILE_BYTES", 10_000)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            return folder, pages, WebArchive.write(pages, str(folder), block_lines=4)
        finally:
            spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def records(folder):
    """The fields and block of every record, read as any WARC tool would."""
    for path in folder.glob("warc/*.warc.gz"):
        with gzip.open(path) as stream:
            while version := stream.readline():
                assert version == b"WARC/1.1\r\n"
                fields = BytesHeaderParser().parsebytes(
                    b"".join(takewhile(bytes.strip, stream))
                )
                yield fields, stream.read(int(fields["Content-Length"]))
                assert stream.read(4) == b"\r\n\r\n"


def test_round_trip(stored):
    _, pages, archive = stored
    expected = [
        (
            page_id,
            *(("revisit", 3) if page_id in (1, 2, None) else ("response", None)),
            html or "",
        )
        for page_id, _, html in EDGE_CASE_PAGES + SITE_PAGES
    ]
    read = archive.read_pages(pages).withColumn(
        "payload", F.col("payload").cast("string")
    )
    assert_same_rows(read.drop("url"), expected)


def test_files_are_standard_warc(stored):
    found = list(records(stored[0]))
    assert len(found) == len(EDGE_CASE_PAGES + SITE_PAGES)
    assert len(list(stored[0].glob("warc/*.warc.gz"))) > 10
    payloads = {
        head["WARC-Record-ID"]: block.partition(b"\r\n\r\n")[2] for head, block in found
    }
    for fields, _ in found:
        payload = payloads[fields.get("WARC-Refers-To", fields["WARC-Record-ID"])]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert fields["WARC-Payload-Digest"] == f"sha1:{digest}"
        assert (
            fields["WARC-Type"] == "response"
            or payloads[fields["WARC-Record-ID"]] == b""
        )


def test_lookup_by_url_and_by_site(spark, stored):
    archive = stored[2]
    respelt = "http://SITE2.test:80/p/20/?a=1&b=2#top"
    urls = create_local_frame(spark, [(respelt,), ("zz.test",)], "url string")
    wanted = [
        (i,) for i, _, _ in SITE_PAGES if i % 7 == 2 and i % 40 == 20 and i % 3 != 1
    ]
    assert wanted
    assert_same_rows(archive.read_urls(urls).select("page_id"), wanted)
    sites = archive.read_sites(
        create_local_frame(spark, [("site3.test",), ("site.test",)], "host string")
    )
    assert_same_rows(
        sites.select("page_id", "url"), [p[:2] for p in SITE_PAGES if p[0] % 7 == 3]
    )


def test_url_keys(spark):
    keys = {
        "https://user@WWW.Example.com:443/A/?y=2&x=1#top": "com,example)/a?x=1&y=2",
        "http://blog.example.com:8080": "com,example,blog:8080)/",
        None: ")/",
    }
    urls = create_local_frame(spark, [(url,) for url in keys], "url string")
    assert dict(urls.select("url", url_key(F.col("url"))).collect()) == keys


def test_damage_is_noticed_and_archives_are_not_overwritten(spark, tmp_path):
    pages = create_local_frame(spark, SITE_PAGES[:1], PAGES_SCHEMA)
    archive = WebArchive.write(pages, str(tmp_path))
    with pytest.raises(FileExistsError):
        WebArchive.write(pages, str(tmp_path))
    (file,) = tmp_path.glob("warc/*.warc.gz")
    file.write_bytes(file.read_bytes()[:-9])
    with pytest.raises(PythonException):
        archive.read_pages(pages).collect()


def test_tasks_that_fail_after_closing_their_files_leave_no_record_twice(
    spark, tmp_path, monkeypatch
):
    def failing_once(task):
        def attempt(*arguments):
            yield from task(*arguments)
            if not TaskContext.get().attemptNumber():
                (tmp_path / task.__name__).touch()
                raise OSError("The executor is lost.")

        return attempt

    steps = {
        web_archive: "_write_records",
        capture_index: "_write_shard",
        task_files: "_move_files",
    }
    for module, name in steps.items():
        monkeypatch.setattr(module, name, failing_once(getattr(module, name)))
    pages = create_local_frame(spark, SITE_PAGES, PAGES_SCHEMA)
    folder = tmp_path / "archive"
    archive = WebArchive.write(pages, str(folder))
    assert {path.name for path in tmp_path.iterdir()} == {"archive", *steps.values()}
    assert {path.name for path in folder.iterdir()} == {"warc", "index"}
    urls = [fields["WARC-Target-URI"] for fields, _ in records(folder)]
    assert sorted(urls) == sorted(url for _, url, _ in SITE_PAGES)
    n_shards = spark.read.parquet(f"{folder}/index/shards").count()
    assert len(list(folder.glob("index/*.gz"))) == 2 * n_shards
    assert archive.read_pages(pages).count() == len(SITE_PAGES)


def test_empty_table(spark, tmp_path):
    pages = create_local_frame(spark, SITE_PAGES[:1], PAGES_SCHEMA)
    assert (
        WebArchive.write(pages.limit(0), str(tmp_path)).read_pages(pages).count() == 0
    )
