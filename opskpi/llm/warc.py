"""A content-addressed web archive.

`write_archive` keeps two tables in one folder:

- `payloads`: each distinct payload once, under the SHA-256 of its bytes;
- `headers`: the exact head of every WARC record (WARC fields, then the HTTP
  head of the response), its type, and the key of its payload.

Among records with equal payloads, the one with the smallest page id is the
`response`; the others are `revisit` records that refer to it and have no
payload of their own. `read_archive` joins the tables again, checks every
payload against its key, and can return the original records byte for byte.

A null payload counts as empty, a null url leaves its header field out, and
repeated rows are kept as often as they occur. Payloads may have any length. Other
columns are ignored. A payload that very many records share is joined in several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opskpi.operators.skew import hot_keys, salted_join

CRLF = "\r\n"
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC4648_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column: 40 bits, or 8 digits, at a time."""
    digest = F.sha1(data)
    blocks = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*blocks), _BASE32_DIGITS, _RFC4648_DIGITS)


def record_id(page_id: Column) -> Column:
    """A stable record id for a page."""
    h = F.md5(F.concat(F.lit("page:"), page_id.cast("string")))
    parts = [F.substring(h, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.when(page_id.isNotNull(), F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">")))


def _field(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "))


def _head(captured_at: str) -> Column:
    """The exact text before a record's payload, from the columns of `write_archive`."""
    http = F.concat_ws(CRLF, F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"),
                       _field("Content-Length", F.col("payload_bytes")), F.lit(CRLF))
    revisit = F.col("record_type") == "revisit"
    block = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    profile = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields = F.concat_ws(
        CRLF, F.lit("WARC/1.1"), _field("WARC-Type", F.col("record_type")),
        _field("WARC-Record-ID", record_id(F.col("page_id"))), F.lit(f"WARC-Date: {captured_at}"),
        _field("WARC-Target-URI", F.col("url")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.when(revisit, F.lit(profile)), _field("WARC-Refers-To", record_id(F.col("refers_to"))),
        F.lit("Content-Type: application/http; msgtype=response"), _field("Content-Length", block), F.lit(CRLF))
    return F.concat(fields, http)


def _by_payload(records: DataFrame, payloads: DataFrame) -> DataFrame:
    return salted_join(records, payloads, ["payload_key"], "inner", hot_on="payload_key", spread_by="page_id",
                       hot=hot_keys(records, "payload_key"))


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    payload_column: str = "html",
) -> None:
    """Write the `payloads` and `headers` tables of `pages` (page_id, url, payload) into a new folder.

    Payloads shorter than `min_revisit_bytes` are always responses.
    """
    payload = F.coalesce(F.encode(F.col(payload_column), "UTF-8"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload"))
    key = F.sha2("payload", 256).alias("payload_key")
    rows.select(key, "payload").groupBy("payload_key").agg(F.any_value("payload").alias("payload")).write.option(
        "compression", "zstd").parquet(f"{folder}/payloads")
    records = rows.select("page_id", "url", key, F.octet_length("payload").cast("long").alias("payload_bytes"),
                          base32_sha1(F.col("payload")).alias("payload_digest"))
    first = records.groupBy("payload_key").agg(F.min("page_id").alias("first_id"))
    again = (F.col("page_id") != F.col("first_id")) & (F.col("payload_bytes") >= min_revisit_bytes)
    typed = _by_payload(records, first).withColumns({
        "record_type": F.when(again, "revisit").otherwise("response"),
        "refers_to": F.when(again, F.col("first_id")),
    })
    typed.select("page_id", "record_type", "refers_to", "payload_key", _head(captured_at).alias("head")).write.option(
        "compression", "zstd").parquet(f"{folder}/headers")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with its payload: page_id, record_type, refers_to, head, payload, payload_bytes, payload_digest.

    Length and digest are those of the payload as read. A payload whose bytes no longer match its key fails the read.
    """
    intact = F.sha2("payload", 256) == F.col("payload_key")
    checked = F.when(intact, F.col("payload")).otherwise(F.raise_error(F.lit("a payload does not match its digest")))
    payloads = spark.read.parquet(f"{folder}/payloads").select("payload_key", checked.alias("payload"))
    return _by_payload(spark.read.parquet(f"{folder}/headers"), payloads).drop("payload_key").withColumns({
        "payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": base32_sha1(F.col("payload"))})


def with_record(records: DataFrame) -> DataFrame:
    """The rows of `read_archive` with the original WARC record of each, byte for byte, as `record`."""
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return records.withColumn("record", F.concat(F.encode("head", "UTF-8"), body, F.lit((CRLF * 2).encode())))
