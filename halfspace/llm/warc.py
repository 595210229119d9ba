"""Read and write WARC 1.1 archives, deduplicating payloads with revisit records."""

import gzip
import io
import string
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from halfspace.errors import require
from halfspace.functions.numeric import quoted
from halfspace.llm.batches import lean_worker
from halfspace.llm.joins import join_group_aggregates, materialize_join_side
from halfspace.sources.scratch import materialize

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "position": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)

# WARC 1.1 format constants, and the extension header that stores the page id.
_VERSION = "WARC/1.1"
_LINE_END = "\r\n"
_BLANK_LINE = "\r\n\r\n"
_HTTP_RESPONSE = "application/http; msgtype=response"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID_HEADER = "WARC-Page-ID"
_BASE32_ALPHABET = string.ascii_lowercase + "234567"

_BYTES_PER_BATCH = 4 << 20
_GZIP_LEVEL = 4
# The minimum window size that zlib accepts, and the ``wbits`` offset that selects the gzip format.
_MIN_WINDOW_BITS, _GZIP_FRAMING = 9, 16


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = 1000,
    date: datetime | None = None,
    compression: str = "gzip",
    file_bytes: int = 16 << 20,
) -> None:
    """Write one record per page to a new ``folder``, with generated headers dated ``date`` (default: now).

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest integer
    id becomes a ``response`` and the rest become ``revisit`` records without a payload. Rows tied for that
    id are all responses, and null ids sort lowest. The payload is text (stored as UTF-8) or binary; a null
    payload is written as empty. A null URL is written as ``about:blank``. Other columns are ignored.

    Only headers are shuffled by digest, so heavily duplicated payloads are cheap to process. Unless
    ``compression`` is ``none``, each record is a separate gzip member, so that archive tools can seek
    to it. Files roll over after the record that reaches ``file_bytes``. Spark's writer commits the files
    and names them ``part-*``.
    """
    require(
        compression in ("gzip", "none"),
        "archives are compressed with gzip or not at all",
    )
    captures = _prepare_captures(pages, id_col, url_col, payload_col)
    headers = materialize(
        captures.drop("payload").where(F.col("size") >= min_revisit_bytes),
        "warc-headers",
    )
    original = F.max(F.struct("id", "record_id", "uri")).alias("original")
    duplicate_groups = (
        headers.groupBy("digest")
        .agg(original, F.count("*").alias("group_rows"))
        .where("group_rows > 1")
    )
    duplicates = join_group_aggregates(
        headers, duplicate_groups, "digest", spread_by="record_id"
    )
    revisits = materialize(
        duplicates.where("id IS DISTINCT FROM original.id"), "warc-revisits"
    )
    responses = captures.join(
        materialize_join_side(revisits.select("record_id"), "warc-revisit-ids"),
        "record_id",
        "anti",
    )

    warc_date = F.lit(
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    revisit_fields = {
        "WARC-Profile": F.lit(_REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "WARC-Refers-To-Date": warc_date,
    }
    records = responses.select(
        _serialize_record("response", warc_date, {}, F.col("payload"))
    )
    records = records.union(
        revisits.select(
            _serialize_record("revisit", warc_date, revisit_fields, F.lit(b""))
        )
    )
    _write_files(records, folder, compression == "gzip", file_bytes)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all records from the plain or gzipped archives at ``path``, with the schema :data:`RECORD_SCHEMA`.

    ``position`` is the record's 0-based index in its file, and header names are lowercased. The payload
    is the record's block without any HTTP headers. Records are split by their declared length, so a
    payload may contain arbitrary bytes. A corrupt file fails the read with an error that names it. Each
    file is loaded whole, as stored, by a single task, and Spark limits its size to 2 GB.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_parse_files, from_arrow_schema(RECORD_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Build an index of the responses and revisits returned by :func:`read_archives`.

    Each row has the record's ``page_id``, ``url`` and ``record_type``; the ``payload_bytes``, hex SHA-1
    ``payload_digest``, ``payload_file`` and ``payload_position`` of the full payload; and for a revisit
    the page that it ``refers_to``. Payloads are read once and never shuffled.

    A revisit is joined to the response whose payload matches its declared SHA-1 (hex or base32). If
    several match, the one with the largest page id is used. Without a SHA-1, the join key falls back to
    ``WARC-Refers-To``. An unmatched revisit keeps its declared digest, and its other resolved columns are null.
    """
    headers = F.col("headers")
    is_response = headers["warc-type"] == "response"
    page_id = headers[_PAGE_ID_HEADER.lower()].try_cast("bigint")
    size = F.octet_length("payload").cast("bigint")
    metadata = F.struct(
        page_id.alias("id"),
        size.alias("size"),
        F.sha1("payload").alias("digest"),
        "file",
        "position",
    )
    captures = records.where(headers["warc-type"].isin("response", "revisit")).select(
        page_id.alias("page_id"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-type"].alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-refers-to"].alias("response_id"),
        F.when(~is_response, headers["warc-payload-digest"]).alias("declared"),
        F.when(~is_response, F.xxhash64("file", "position")).alias("lot"),
        F.when(is_response, metadata).alias("stored"),
    )
    captures = materialize(captures, "warc-index")
    is_revisit = F.col("record_type") == "revisit"
    declared_sha1 = _hex_sha1(F.col("declared"))
    responses = captures.where(~is_revisit)
    join_key = F.coalesce(declared_sha1, "response_id", F.lit(""))
    revisits = captures.where(is_revisit).drop("stored").withColumn("key", join_key)

    keyed_responses = responses.select(
        F.explode(F.array("stored.digest", "record_id")).alias("key"), "stored"
    )
    originals = (
        keyed_responses.where("key != ''")
        .groupBy("key")
        .agg(F.max("stored").alias("stored"))
    )
    revisit_counts = revisits.groupBy("key").agg(F.count("*").alias("group_rows"))
    resolved = join_group_aggregates(
        revisits, revisit_counts.join(originals, "key", "left"), "key", spread_by="lot"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        F.col("stored.size").alias("payload_bytes"),
        F.coalesce(
            "stored.digest", declared_sha1, F.substring_index("declared", ":", -1)
        ).alias("payload_digest"),
        "record_type",
        F.when(is_revisit, F.col("stored.id")).alias("refers_to"),
        "url",
        F.col("stored.file").alias("payload_file"),
        F.col("stored.position").alias("payload_position"),
    )


def _hex_sha1(declared_digest: Column) -> Column:
    """Normalize a ``sha1:`` digest field to lowercase hex. Return null for any other value."""
    value = F.lower(
        F.regexp_extract(declared_digest, "(?i)^sha-?1:([0-9a-f]{40}|[a-z2-7]{32})$", 1)
    )
    digits = F.translate(
        value, _BASE32_ALPHABET, (string.digits + string.ascii_lowercase)[:32]
    )
    hex_chunks = [
        F.lpad(F.conv(F.substring(digits, start, 8), 32, 16), 10, "0")
        for start in range(1, 32, 8)
    ]
    return F.when(F.length(value) == 32, F.lower(F.concat(*hex_chunks))).when(
        F.length(value) == 40, value
    )


def _prepare_captures(
    pages: DataFrame, id_col: str, url_col: str, payload_col: str
) -> DataFrame:
    uri = F.coalesce(F.col(quoted(url_col)), F.lit("about:blank"))
    for character in " \t\r\n":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    payload = F.coalesce(F.col(quoted(payload_col)).cast("binary"), F.lit(b""))
    projected = pages.select(
        F.col(quoted(id_col)).cast("bigint").alias("id"),
        uri.alias("uri"),
        payload.alias("payload"),
    )
    captures = projected.withColumns(
        {"size": F.octet_length("payload"), "digest": F.sha1("payload")}
    )
    # Use a deterministic, name-based UUID so that a retried task writes the ids that other records reference.
    name_hash = F.md5(F.concat_ws(" ", "id", "uri", "digest"))
    record_id = F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return captures.withColumn("record_id", record_id)


def _serialize_record(
    record_type: str, date: Column, extra_fields: dict[str, Column], body: Column
) -> Column:
    """Serialize a complete WARC record to bytes, omitting null header fields."""
    http_header = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_LINE_END}Content-Length: "), "size", F.lit(_BLANK_LINE)
    )
    fields = {
        "WARC-Type": F.lit(record_type),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        **extra_fields,
        _PAGE_ID_HEADER: F.col("id"),
        "Content-Type": F.lit(_HTTP_RESPONSE),
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    headers = F.concat(
        F.concat_ws(_LINE_END, F.lit(_VERSION), *lines), F.lit(_BLANK_LINE), http_header
    )
    return F.concat(headers.cast("binary"), body, F.lit(_BLANK_LINE.encode())).alias(
        "record"
    )


def _write_files(
    records: DataFrame, folder: str, use_gzip: bool, file_bytes: int
) -> None:
    """Pack records into size-bounded files and write each as a single row through Spark's text writer.

    The writer appends a separator to every row, so each file's last byte is stripped and supplied as the
    separator. A gzip member ends in a zero byte unless it holds 16 MB or more, in which case an empty
    member is appended.
    """
    last_byte = b"\0" if use_gzip else b"\n"

    def build_file_batch(content: bytearray) -> pa.RecordBatch:
        if not content.endswith(last_byte):
            content += _gzip_member(b"")
        return pa.record_batch(
            {"content": pa.array([memoryview(content)[:-1]], pa.binary())}
        )

    def pack_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with lean_worker():
            content = bytearray()
            for record in (
                value.as_py() for batch in batches for value in batch["record"]
            ):
                content += _gzip_member(record) if use_gzip else record
                if len(content) >= file_bytes:
                    yield build_file_batch(content)
                    content = bytearray()
            if content:
                yield build_file_batch(content)

    files = records.mapInArrow(pack_records, "content binary").select(
        F.col("content").cast("string")
    )
    files.write.option("maxRecordsPerFile", 1).text(
        folder, compression="none", lineSep=last_byte.decode()
    )


def _gzip_member(record: bytes) -> bytes:
    """Compress a record into a gzip member, sizing the window and hash table to the record.

    For short records, initializing full-size buffers costs more than the compression itself.
    """
    window_bits = min(
        max(len(record).bit_length() + 1, _MIN_WINDOW_BITS), zlib.MAX_WBITS
    )
    memory_level = zlib.DEF_MEM_LEVEL - (zlib.MAX_WBITS - window_bits)
    compressor = zlib.compressobj(
        _GZIP_LEVEL, wbits=_GZIP_FRAMING + window_bits, memLevel=memory_level
    )
    return compressor.compress(record) + compressor.flush()


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for path, content in (
        file
        for batch in batches
        for file in zip(batch["path"].to_pylist(), batch["content"])
    ):
        try:
            for position, (headers, payload) in enumerate(
                _parse_records(content.as_py())
            ):
                records.append(
                    {
                        "file": path,
                        "position": position,
                        "headers": headers,
                        "payload": payload,
                    }
                )
                buffered_bytes += len(payload) + sum(map(len, headers.values()))
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
        except (ValueError, EOFError, OSError, zlib.error) as error:
            raise ValueError(f"{path} is not a whole WARC file: {error}") from error
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def _parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    for first_line in filter(bytes.strip, stream):
        if not first_line.startswith(b"WARC/"):
            raise ValueError("a record does not begin with a version line")
        headers, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip(_LINE_END):
            if line[0] in " \t":
                headers[name] = f"{headers.get(name, '')} {line.strip()}"
            else:
                name, _, value = line.partition(":")
                headers[name := name.lower()] = value.strip(" \t")
        length = int(headers.get("content-length", ""))
        block = stream.read(length)
        if len(block) != length:
            raise ValueError("a record is shorter than it declares")
        is_http = headers.get("content-type", "").startswith("application/http")
        yield headers, block.partition(_BLANK_LINE.encode())[2] if is_http else block
