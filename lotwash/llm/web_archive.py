"""WARC storage for web pages, with a capture index for fetching any page in a few range reads."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwash.llm import warc_records
from lotwash.llm.capture_index import BLOCK_LINES, search_index, url_key, write_index
from lotwash.llm.task_files import TaskFolder, repartition_reads, publish
from lotwash.llm.tasks import Batches, Columns, rows_to_batches, map_batches
from lotwash.operators.columns import require_columns
from lotwash.operators.lookup import lookup
from lotwash.sources.files import Folder, StagingFolder
from lotwash.workspace import checkpoint

# A revisit record itself takes a few hundred bytes, so smaller payloads are not deduplicated.
MIN_REVISIT_BYTES = 1000

# Roll over to a new file at this size, as the WARC standard recommends.
FILE_BYTES = 10**9

# Reads are bucketed into file ranges of this size, and each range is handled by a single task.
_STRETCH_BYTES = 1024 * 1024
_PAGES_AT_ONCE = 256

_PLACE = "struct<file: string, offset: long, length: long>"
_CAPTURE = {
    "page_id": "long",
    "url": "string",
    "shared_payload": "string",
    "is_revisit": "boolean",
    "place": _PLACE,
}
_PAGE = {
    "page_id": "long",
    "url": "string",
    "record_type": "string",
    "refers_to": "long",
    "payload": "binary",
}


@dataclass(frozen=True)
class WebArchive:
    """A directory with gzipped WARC files under ``warc`` and their index under ``index``.

    All read methods return one row per record: ``page_id``, ``url``, ``record_type``, ``refers_to``
    and ``payload``. A revisit's payload is resolved from its response record, and every payload is
    verified against its digest.
    """

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        path: str,
        captured_at: datetime | None = None,
        block_lines: int = BLOCK_LINES,
    ) -> "WebArchive":
        """Write a new archive with one record per row of ``page_id``, ``url`` and ``html``.

        The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
        ``MIN_REVISIT_BYTES`` are deduplicated: the row with the largest id becomes a response and
        the others become revisits. Null ids sort lowest, and rows tied for the largest id all
        become responses. A missing URL is stored as ``about:blank``. Duplicate rows produce
        identical records, other columns are ignored, and empty input produces an empty archive.
        A large page is written as a single record, and its task holds a few copies of it in memory.
        Each page is stored exactly once, regardless of task retries.
        """
        spark = pages.sparkSession
        if any(map(Folder(spark, path).holds, ("warc", "index"))):
            raise FileExistsError(
                f"{path} holds an archive, or a part of one, already."
            )
        date = (
            (captured_at or datetime.now())
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        with StagingFolder(spark, f"{path}/warc") as staging:
            write_partition = partial(_write_records, staging.address, date, FILE_BYTES)
            captures = checkpoint(
                map_batches(
                    _deduplicate_payloads(pages), write_partition, _schema(_CAPTURE)
                )
            )
            publish(
                captures.select("place.file"), staging, Folder(spark, f"{path}/warc")
            )
        responses = (
            captures.where("shared_payload IS NOT NULL AND NOT is_revisit")
            .groupBy("shared_payload")
            .agg(F.min("place").alias("response"))
        )
        entries = lookup(captures, responses, ["shared_payload"]).select(
            _page_key().alias("key"),
            F.to_json(F.struct("place", "response")).alias("entry"),
        )
        write_index(entries, f"{path}/index", block_lines)
        return cls(spark, path)

    def read_pages(self, keys_df: DataFrame) -> DataFrame:
        """Read the records matching the given (``url``, ``page_id``) pairs."""
        return self._read(keys_df.select(_page_key()))

    def read_urls(self, urls_df: DataFrame) -> DataFrame:
        """Read all records for each ``url``, ignoring scheme, case, fragment and parameter order."""
        return self._read(
            urls_df.select(F.concat(url_key(F.col("url")), F.lit(" "))).distinct()
        )

    def read_sites(self, hosts_df: DataFrame) -> DataFrame:
        """Read all records for each ``host`` and its subdomains."""
        reversed_host = F.substring_index(url_key(F.col("host")), ")", 1)
        prefixes = F.array(
            *(F.concat(reversed_host, F.lit(delimiter)) for delimiter in "),:")
        )
        return self._read(hosts_df.select(F.explode(prefixes)).distinct())

    def _read(self, prefixes: DataFrame) -> DataFrame:
        entries = search_index(self.spark, f"{self.path}/index", prefixes)
        entry = F.from_json("entry", f"place {_PLACE}, response {_PLACE}")
        locations = entries.select(entry.alias("entry")).select("entry.*")
        offset_bucket = F.expr(f"place.offset DIV {_STRETCH_BYTES}")
        locations = repartition_reads(
            locations, "place.file", offset_bucket
        ).sortWithinPartitions("place")
        read_partition = partial(
            _read_records, Folder(self.spark, f"{self.path}/warc").address
        )
        return map_batches(locations, read_partition, _schema(_PAGE))


def _schema(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def _page_key() -> Column:
    return F.concat_ws(
        " ", url_key(F.col("url")), F.expr("lpad(nvl(hex(page_id), '-'), 16, '0')")
    )


def _deduplicate_payloads(pages: DataFrame) -> DataFrame:
    """Build the record fields, grouping on digests only and dropping the payloads of revisits."""
    require_columns(pages, ["page_id", "url", "html"])
    record_hash_sql = "md5(concat_ws(' ', page_id, url, sha256))"
    hashed_pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    ).selectExpr(
        "*",
        "octet_length(payload) AS n_bytes",
        "sha2(payload, 256) AS sha256",
        f"""regexp_replace({record_hash_sql}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})',
            '<urn:uuid:$1-$2-3$3-8$4-$5>') AS record_id""",
    )
    originals = (
        hashed_pages.where(f"n_bytes >= {MIN_REVISIT_BYTES}")
        .groupBy("sha256")
        .agg(
            F.expr("max((page_id, url, record_id)) AS original"),
            F.count("*").alias("n_pages"),
        )
        .where("n_pages > 1")
    )
    return lookup(hashed_pages, originals, ["sha256"]).selectExpr(
        "page_id",
        "url",
        "record_id",
        "n_bytes",
        "sha1(payload) AS sha1",
        "if(original IS NULL, NULL, sha256) AS shared_payload",
        "original IS NOT NULL AND NOT page_id <=> original.page_id AS is_revisit",
        "if(is_revisit, original, NULL) AS original",
        "if(is_revisit, NULL, payload) AS payload",
    )


def _write_records(
    address: str, date: str, file_bytes: int, batches: Batches
) -> Iterator[Columns]:
    def write_pages() -> Iterator[tuple]:
        pages = (page for batch in batches for page in batch.to_pylist())
        for first_page in pages:
            with TaskFolder(address).new_file(".warc.gz") as writer:
                for page in chain([first_page], pages):
                    page["place"] = writer.append(
                        warc_records.encode_record(page, date)
                    )
                    yield tuple(page[name] for name in _CAPTURE)
                    if writer.size >= file_bytes:
                        break

    return rows_to_batches(write_pages(), list(_CAPTURE))


def _read_records(address: str, batches: Batches) -> Iterator[Columns]:
    folder = TaskFolder(address)
    read_record = lru_cache(4)(
        lambda *location: warc_records.decode_record(folder.read_member(*location))
    )

    def read_page(place: dict, response: dict | None) -> tuple:
        headers, _ = read_record(*place.values())
        _, payload = read_record(*(response or place).values())
        if hashlib.sha1(payload).hexdigest() != warc_records.get_payload_sha1(headers):
            raise ValueError(
                f"The payload of the record at {place} does not match its digest."
            )
        page_id, refers_to = (
            int(headers[name]) if name in headers else None
            for name in (warc_records.PAGE_ID, warc_records.REFERS_TO_PAGE_ID)
        )
        return (
            page_id,
            headers["WARC-Target-URI"],
            headers["WARC-Type"],
            refers_to,
            payload,
        )

    pages = (read_page(**row) for batch in batches for row in batch.to_pylist())
    return rows_to_batches(pages, list(_PAGE), _PAGES_AT_ONCE)
