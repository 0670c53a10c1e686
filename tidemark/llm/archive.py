"""A content-addressed web archive: payload bytes once, exact record headers beside them.

``write_archive`` makes two tables below a folder:

* ``payloads``: every distinct payload once, under its SHA-256 digest;
* ``headers``: one WARC/1.1 header per record, byte for byte as it stands in a WARC file, with
  the digest of its payload.

``read_archive`` joins them back into records, after checking each payload against its digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of bytes as 32 upper-case base32 characters.

    Ten hexadecimal digits are 40 bits, thus eight digits to base 32.
    """
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _uri(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), record_id.cast("string"), F.lit(">"))


def write_archive(
    pages: DataFrame, folder: str, record_id: str = "page_id", url: str = "url", payload: str = "html", min_bytes: int = 0
) -> None:
    """Archive every row of ``pages`` as one record in a new ``folder``.

    Among records with equal payloads of at least ``min_bytes`` bytes, the one with the smallest
    id is the response and the others are revisits that refer to it; shorter payloads are always
    responses. A null payload is archived as an empty one. A record without url has no target
    header; line breaks in a url are escaped so that they cannot start another header.
    """
    spark = pages.sparkSession
    content = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    records = pages.select(F.col(record_id).alias("record_id"), F.col(url).alias("url"), content.alias("payload")).withColumn(
        "digest", F.sha2("payload", 256)
    )
    (
        records.groupBy("digest")
        .agg(F.min("record_id").alias("first_id"), F.first("payload").alias("payload"))
        .write.parquet(f"{folder}/payloads")
    )
    known = spark.read.parquet(f"{folder}/payloads").select("digest", "first_id")
    (
        records.withColumns({"sha1": base32_sha1(F.col("payload")), "n_bytes": F.octet_length("payload")})
        .drop("payload")
        .join(known, "digest")
        .select("record_id", _header(min_bytes).alias("header"), "digest")
        .write.parquet(f"{folder}/headers")
    )


def _header(min_bytes: int) -> Column:
    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit(END))

    revisit = (F.col("n_bytes") >= min_bytes) & (F.col("record_id") != F.col("first_id"))
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    refers = F.concat(line("WARC-Refers-To", _uri(F.col("first_id"))), line("WARC-Profile", F.lit(PROFILE)))
    return F.concat(
        F.lit(f"WARC/1.1{END}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _uri(F.col("record_id"))),
        line("WARC-Date", F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisit, refers).otherwise(""),
        line("Content-Length", F.when(revisit, 0).otherwise(F.col("n_bytes")).cast("string")),
        F.lit(END),
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive: ``record_id``, ``header``, ``payload``, ``payload_bytes``,
    ``payload_digest`` (base32 SHA-1), ``record_type`` and ``refers_to`` (an id, for revisits).

    Every payload is hashed anew; one that no longer matches its digest raises an error. The
    length and digest are taken before the join, so a reader that asks only for them moves no
    payload.
    """
    payloads = spark.read.parquet(f"{folder}/payloads")
    headers = spark.read.parquet(f"{folder}/headers")
    intact = F.sha2("payload", 256) == F.col("digest")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("string")
    checked = payloads.select(
        "digest",
        "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(intact, base32_sha1(F.col("payload"))).otherwise(damaged).alias("payload_digest"),
    )
    field = lambda name, value: F.regexp_extract("header", rf"\r\n{name}: {value}\r\n", 1)
    id_type = headers.schema["record_id"].dataType
    return headers.join(checked, "digest").select(
        "record_id",
        "header",
        "payload",
        "payload_bytes",
        "payload_digest",
        field("WARC-Type", "([a-z]+)").alias("record_type"),
        F.nullif(field("WARC-Refers-To", "<urn:record:(.*?)>"), F.lit("")).cast(id_type).alias("refers_to"),
    )


def record_bytes(records: DataFrame) -> Column:
    """The bytes of each record of ``read_archive`` as they stand in a WARC file."""
    block = F.when(records["record_type"] == "revisit", F.lit(b"")).otherwise(records["payload"])
    return F.concat(F.encode(records["header"], "UTF-8"), block, F.lit(b"\r\n\r\n"))
