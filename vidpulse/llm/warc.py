"""A content-addressed WARC archive: record headers in one table, each distinct payload once in another.

The address of a payload is its SHA-256, verified when it is stored and when it is read.
Headers are kept byte for byte, so a join of the two tables gives back every record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.tables import materialize, read
from vidpulse.session import run_dir

#: Shorter payloads are no revisits: a reference would not be much smaller.
MIN_REVISIT_BYTES = 1000
#: Tells readers that a revisit has the payload of the record it refers to.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = "\r\n"


def record_id(page: Column) -> Column:
    """The WARC record id of a page; one without an id gets a random one."""
    return F.concat(F.lit("<urn:"), F.coalesce(F.concat(F.lit("page:"), page.cast("string")),
                                               F.concat(F.lit("uuid:"), F.uuid())), F.lit(">"))


def header(name: str) -> Column:
    """The value of a named field in the column ``header``, empty if it is absent."""
    return F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1)


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z",
                  min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Archive ``pages`` (page_id, url, html) below ``path``, which must not exist.

    ``path``/records has a header per row of ``pages``, ``path``/payloads the bytes of each distinct
    html text in UTF-8; a null text is an empty payload. Of equal payloads the row with the largest
    page_id is the response, and the others are revisits that refer to it. Repeated rows give repeated
    records, pages without an id are never revisits, and an empty table gives an empty archive.
    """
    html = F.coalesce("html", F.lit(""))
    measured = materialize(pages.select(
        "page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "").alias("url"),
        F.octet_length(html).alias("bytes"), F.sha2(html, 256).alias("address"), F.sha1(html).alias("sha1")), "warc")
    groups = measured.groupBy("address").agg(
        F.max("page_id").alias("keeper"), F.count("*").alias("copies"),
        F.when((F.min("sha1") == F.max("sha1")) & (F.min("bytes") == F.max("bytes")), True).otherwise(
            F.raise_error(F.lit("two payloads share one SHA-256"))).alias("verified")).where("verified")
    shared = materialize(groups.where("copies > 1").select("address", "keeper"), "warc")
    rows = measured.join(shared, "address", "left").withColumn("revisit", F.coalesce(
        (F.col("bytes") >= min_revisit_bytes) & (F.col("page_id") < F.col("keeper")), F.lit(False)))
    fields = [F.lit("WARC/1.1"),
              F.concat(F.lit("WARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response")),
              F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("page_id"))),
              F.lit(f"WARC-Date: {date}"),
              F.concat(F.lit("WARC-Target-URI: "), "url"),
              F.concat(F.lit("WARC-Payload-Digest: sha1:"), "sha1"),
              F.when(F.col("revisit"), F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
              F.when(F.col("revisit"), F.concat(F.lit("WARC-Refers-To: "), record_id(F.col("keeper")))),
              F.lit("Content-Type: text/html; charset=utf-8"),
              F.concat(F.lit("Content-Length: "), F.when(F.col("revisit"), 0).otherwise(F.col("bytes")).cast("string"))]
    rows.select("address", F.concat(F.concat_ws(END, *fields), F.lit(END + END)).alias("header")).write.option(
        "compression", "zstd").parquet(f"{path}/records")
    spare = materialize(measured.join(shared, "address").where(
        F.col("page_id").isNull() & F.col("keeper").isNotNull() | (F.col("page_id") < F.col("keeper")))
        .select(F.col("page_id").alias("spare"), F.col("address").alias("of")).distinct(), "warc")
    # by payload as well: pages without an id, or with a repeated one, may differ in theirs
    (pages.select("page_id", F.sha2(html, 256).alias("address"), html.cast("binary").alias("payload"))
     .join(spare, F.col("page_id").eqNullSafe(F.col("spare")) & (F.col("address") == F.col("of")), "left_anti")
     .select("address", "payload").write.option("compression", "zstd").parquet(f"{path}/payloads"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archive: header, and payload with a revisit's taken from its response.

    A payload that does not match its address stops the job.
    """
    stored = spark.read.parquet(f"{path}/payloads").dropDuplicates(["address"])
    checked = stored.select("address", F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "address")).cast("binary")).alias("payload"))
    return spark.read.parquet(f"{path}/records").join(checked, "address").select("header", "payload")


def write_warc_files(records: DataFrame, path: str) -> None:
    """The records of :func:`read_archive` as plain WARC files, one per partition.

    Revisits are written without a payload.
    """
    body = F.when(header("WARC-Type") == "revisit", "").otherwise(F.col("payload").cast("string"))
    records.select(F.concat("header", body)).write.option("lineSep", END + END).text(path)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archive back, and describe each record from what was read."""
    path = run_dir(spark, "warc")
    write_archive(read(spark, root, "pages"), path)
    page = r"<urn:page:(-?\d+)>"
    return read_archive(spark, path).select(
        F.regexp_extract(header("WARC-Record-ID"), page, 1).try_cast("bigint").alias("page_id"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"),
        header("WARC-Type").alias("record_type"),
        F.regexp_extract(header("WARC-Refers-To"), page, 1).try_cast("bigint").alias("refers_to"))
