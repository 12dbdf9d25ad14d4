"""Web archives in the WARC format: written from tables of pages, and read back as captures.

A capture is a transaction of several records: the request, the response (or,
for a payload stored before, a revisit that refers to its response) and
metadata.  Records name the record they belong to in ``WARC-Concurrent-To``.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import stored

#: What parts two records when an archive is read as text; payloads may hold it too.
_MARK = "WARC/1."
_CRLF = "\r\n"

_RECORD = "archive string, headers map<string,string>, concurrent_to array<string>, block binary, complete boolean"


def _record(kind: str, record_id: Column, headers: dict[str, Column], block: Column) -> Column:
    """One record without its closing blank lines; headers that are null are left out."""
    fixed = {"WARC-Type": F.lit(kind), "WARC-Record-ID": record_id, "WARC-Date": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")}
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in (fixed | headers | {"Content-Length": F.octet_length(block).cast("string")}).items()]
    return F.concat(F.concat_ws(_CRLF, F.lit(f"{_MARK}1"), *lines), F.lit(_CRLF * 2), block)


def write_archives(pages: DataFrame, path: str, id_col: str, url_col: str, payload_col: str, least_revisit: int = 100, file_pages: int = 20_000) -> None:
    """Writes a request, a response or revisit, and a metadata record for every page.

    Of pages with equal payloads of at least ``least_revisit`` bytes, that with
    the smallest id holds the payload; the others revisit it.  Rows that share
    this smallest id and payload are all responses.  Null payloads are empty,
    rows without an id come last, line breaks in an address are escaped.  The
    metadata record has the page's id.  ``path`` must be new; each of its
    files is a gzip-compressed archive of at most ``file_pages`` pages.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(bytearray()))
    url = F.regexp_replace(F.regexp_replace(F.col(url_col).cast("string"), "\r", "%0D"), "\n", "%0A")
    page = pages.select(F.col(id_col).alias("id"), url.alias("url"), payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    row_id = F.struct(F.col("id").isNull().alias("last"), "id", "url")
    # Stored first, so that Spark knows its size when it plans the join with the payloads.
    repeated = stored(
        page.where(F.octet_length("payload") >= least_revisit).groupBy("digest").agg(F.min(row_id).alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"),
        "repeated-payloads",
    )
    found = page.join(repeated, "digest", "left")

    def urn(part: str, row: str = "") -> Column:
        """A name-based identifier for one record of a page."""
        h = F.md5(F.concat_ws("\n", F.lit(part), F.to_json(F.struct(F.col(f"{row}id").alias("id"), F.col(f"{row}url").alias("url"))), "digest"))
        return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *[F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]), F.lit(">"))

    about = {"WARC-Target-URI": F.col("url")}
    sha = {"WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest")}
    of_page = about | {"WARC-Concurrent-To": urn("response")}
    http = {"Content-Type": F.lit("application/http; msgtype=response")}
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}Content-Length: "), F.octet_length("payload").cast("string"), F.lit(_CRLF * 2))
    request = _record("request", urn("request"), of_page | {"Content-Type": F.lit("application/http; msgtype=request")}, F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{_CRLF * 2}")))
    response = _record("response", urn("response"), about | sha | http, F.concat(head, F.col("payload").cast("string")))
    profile = F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    revisit = _record("revisit", urn("response"), about | sha | http | {"WARC-Profile": profile, "WARC-Refers-To": urn("response", "first.")}, head)
    fields = F.coalesce(F.concat(F.lit("page-id: "), F.col("id").cast("string"), F.lit(_CRLF)), F.lit(""))
    metadata = _record("metadata", urn("metadata"), of_page | {"Content-Type": F.lit("application/warc-fields")}, fields)
    holds = F.col("first").isNull() | F.col("id").eqNullSafe(F.col("first.id"))
    value = F.concat_ws(_CRLF * 2, request, F.when(holds, response).otherwise(revisit), metadata)
    found.select(value.alias("value")).write.mode("errorifexists").option("lineSep", _CRLF * 2).option("compression", "gzip").option("maxRecordsPerFile", file_pages).text(path)


def _parse(record: bytes, archive: str) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    headers, concurrent = {}, []
    for line in head.decode("utf-8", "replace").split(_CRLF)[1:]:
        name, _, value = line.partition(":")
        if name.strip().lower() == "warc-concurrent-to":
            concurrent.append(value.strip())
        elif name.strip():
            headers[name.strip().lower()] = value.strip()
    size = _block_size(head)
    return archive, headers, concurrent, rest[:size], len(rest) >= size


def _block_size(head: bytes) -> int:
    size = re.search(rb"(?im)^content-length:[ \t]*(\d+)", head)
    return int(size[1]) if size else 0


def _records(batches):
    """Joins pieces that were cut at a mark inside a block, and parses the records."""
    kept, needed, archive = bytearray(), None, None

    def rows(found: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string(), pa.map_(pa.string(), pa.string()), pa.list_(pa.string()), pa.binary(), pa.bool_()]
        columns = [pa.array([list(x.items()) if isinstance(x, dict) else x for x in c], t) for c, t in zip(list(zip(*found)) or [()] * 5, kinds)]
        return pa.RecordBatch.from_arrays(columns, ["archive", "headers", "concurrent_to", "block", "complete"])

    for batch in batches:
        out = []
        for name, piece in zip(batch.column(0).to_pylist(), batch.column(1)):
            if name != archive:
                if kept:
                    out.append(_parse(bytes(kept), archive))
                # What stands before an archive's first mark is no record.
                kept, needed, archive = bytearray(), None, name
                continue
            kept += _MARK.encode() * bool(kept) + piece.as_buffer()
            if needed is None and (end := kept.find(b"\r\n\r\n")) >= 0:
                needed = end + 4 + _block_size(kept[:end])
            if needed is not None and len(kept) >= needed:
                out.append(_parse(bytes(kept), archive))
                kept, needed = bytearray(), None
        yield rows(out)
    if kept:
        yield rows([_parse(bytes(kept), archive)])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of gzip-compressed archives.

    Each archive is read as a stream in one task, a record at a time, whatever
    its size.  Columns: ``archive`` (its file), ``record_id``, ``record_type``,
    ``headers`` (names in lower case), ``concurrent_to``, ``payload`` (of HTTP
    messages in responses and revisits the body, else the whole block) and
    ``complete``: false for a last record that is cut short.
    """
    text = spark.read.option("lineSep", _MARK).text(path)
    name = F.col("_metadata.file_path")
    whole = F.when(name.endswith(".gz"), name).otherwise(F.raise_error(F.concat(F.lit("not a gzip-compressed archive: "), name)))
    found = text.select(whole.alias("archive"), F.col("value").cast("binary").alias("piece")).mapInArrow(_records, _RECORD)
    kind = F.col("headers")["warc-type"]
    head = F.octet_length(F.substring_index(F.col("block").cast("string"), _CRLF * 2, 1))
    payload = F.when(kind.isin("response", "revisit"), F.call_function("substring", F.col("block"), head + 5)).otherwise(F.col("block"))
    return found.select("archive", F.col("headers")["warc-record-id"].alias("record_id"), kind.alias("record_type"), "headers", "concurrent_to", payload.alias("payload"), "complete")


def captures(records: DataFrame) -> DataFrame:
    """One row for each response or revisit, with the records that belong to it.

    Requests and metadata are joined to it through concurrent-to identifiers,
    whichever of the two names the other.  The result has the columns of
    ``records``, and ``requests`` and ``metadata``: arrays of (record_id,
    headers, payload), null where there are none.  Requests and metadata of no
    capture are left out.  ``records`` are read several times: store them
    first, without payloads that are not needed.
    """
    main = records.where(F.col("record_type").isin("response", "revisit"))
    part = F.struct("record_id", "record_type", "headers", "payload").alias("part")
    parts = records.where(F.col("record_type").isin("request", "metadata"))
    naming = parts.select(F.explode("concurrent_to").alias("capture"), part)
    named = main.select(F.explode("concurrent_to").alias("record_id"), F.col("record_id").alias("capture"))
    named = parts.join(named, "record_id").where(~F.array_contains("concurrent_to", F.col("capture"))).select("capture", part)

    def of(kind: str) -> Column:
        found = F.collect_list(F.when(F.col("part.record_type") == kind, F.struct("part.record_id", "part.headers", "part.payload")))
        order = lambda a, b: F.when(a["record_id"] < b["record_id"], -1).when(a["record_id"] > b["record_id"], 1).otherwise(0)
        return F.when(F.size(found) > 0, F.array_sort(found, order))

    together = naming.unionByName(named).groupBy("capture").agg(of("request").alias("requests"), of("metadata").alias("metadata"))
    return main.join(together, F.col("record_id") == F.col("capture"), "left").drop("capture")


def metadata_field(name: str) -> Column:
    """Value of a field in the metadata records of a capture; null if there is none."""
    found = F.transform("metadata", lambda m: F.regexp_extract(m["payload"].cast("string"), f"(?im)^{name}:[ \\t]*([^\\r\\n]*)", 1))
    return F.get(F.filter(found, lambda value: value != ""), F.lit(0))
