"""A content-addressed archive of WARC records.

Payloads are stored once each, under their SHA-256. The headers of every record are
stored apart, exactly as they would stand in a WARC file, with the digest of their
payload. Joining both restores the records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollkit.llm.shared import stored, stored_path

END = "\r\n"


def base32(hexadecimal: Column) -> Column:
    """Base32 of a 160-bit number in hexadecimal: five digits there are four here."""
    groups = [F.lpad(F.conv(F.substring(hexadecimal, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


@dataclass(frozen=True)
class PageArchive:
    """Folders ``payloads`` and ``headers`` below ``path``."""

    spark: SparkSession
    path: str

    def write(self, pages: DataFrame, least: int = 0) -> None:
        """Archives every row of ``pages`` (page_id, url, html); a null html is an empty payload.

        Of the records with equal payloads of at least ``least`` bytes, that with the
        largest page_id is the response and the others are revisits of it. A repeated
        row gives a repeated record. A record without page_id is named by its digest.
        """
        body = F.coalesce("html", F.lit("")).cast("binary")
        facts = stored(pages.select(
            F.col("page_id").cast("long").alias("page_id"), "url", F.sha2(body, 256).alias("digest"),
            base32(F.sha1(body)).alias("sha1"), F.octet_length(body).cast("long").alias("bytes")), "page-facts")
        newest = stored(facts.groupBy("digest", "page_id").agg(F.count("*").alias("rows"))
                        .groupBy("digest").agg(F.max(F.struct("page_id", "rows")).alias("last"))
                        .select("digest", F.col("last.page_id").alias("response"), "last.rows"), "page-responses")
        revisit = ~F.col("page_id").eqNullSafe(F.col("response")) & (F.col("bytes") >= least)
        http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), "bytes", F.lit(END * 2))
        fields = {
            "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": F.coalesce(
                F.concat(F.lit("<urn:page:"), "page_id", F.lit(">")), F.concat(F.lit("<urn:sha256:"), "digest", F.lit(">"))),
            "WARC-Date": F.lit("1970-01-01T00:00:00Z"),
            "WARC-Target-URI": F.regexp_replace("url", r"[\x00-\x20]", ""),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
            "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            "WARC-Refers-To": F.when(revisit, F.concat(F.lit("<urn:page:"), "response", F.lit(">"))),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": (F.length("http") + F.when(revisit, 0).otherwise(F.col("bytes"))).cast("string"),
        }
        head = F.concat_ws(END, F.lit("WARC/1.1"), *[F.concat(F.lit(k + ": "), v) for k, v in fields.items()])
        (facts.join(newest, "digest").withColumn("http", http)
         .select("page_id", "digest", F.concat(head, F.lit(END * 2), "http").alias("header")).write.parquet(f"{self.path}/headers"))
        named = pages.select(F.col("page_id").cast("long").alias("response"), F.sha2(body, 256).alias("digest"), body.alias("payload"))

        def of(responses: DataFrame) -> DataFrame:
            same = (named["digest"] == responses["digest"]) & named["response"].eqNullSafe(responses["response"])
            return named.join(responses, same, "left_semi").select("digest", "payload")

        payloads, repeated = of(newest.where("rows = 1")), newest.where("rows > 1")
        if not repeated.isEmpty():  # only these payloads need a shuffle to be stored once
            payloads = payloads.union(of(repeated).dropDuplicates(["digest"]))
        payloads.write.parquet(f"{self.path}/payloads")

    def headers(self) -> DataFrame:
        """(page_id, digest, header) of every record."""
        return self.spark.read.parquet(f"{self.path}/headers")

    def payloads(self) -> DataFrame:
        """(digest, payload), each payload once. One that doesn't have its digest stops the job."""
        sound = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
            F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary"))
        return self.spark.read.parquet(f"{self.path}/payloads").select("digest", sound.alias("payload"))

    def records(self) -> DataFrame:
        """(page_id, header, payload) of every record, revisits with the payload they refer to."""
        return self.headers().join(self.payloads(), "digest").select("page_id", "header", "payload")

    def export(self, path: str) -> None:
        """Writes plain WARC files. The separator between rows is the one between records."""
        row = F.when(header_field("WARC-Type") == "revisit", F.col("header")).otherwise(F.concat("header", F.col("payload").cast("string")))
        self.records().select(row).write.option("lineSep", END * 2).text(path)


def header_field(name: str) -> Column:
    """The value of a field of the WARC header, null if it isn't there."""
    value = F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)", 1)
    return F.when(value != "", value)


def archived_pages(pages: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) per page, from the archive written of them."""
    archive = PageArchive(pages.sparkSession, stored_path(pages.sparkSession, "page-archive"))
    archive.write(pages)
    measured = archive.payloads().select(  # once per payload, so that only its measures are shuffled
        "digest", F.octet_length("payload").cast("long").alias("payload_bytes"), base32(F.sha1("payload")).alias("payload_digest"))
    return archive.headers().join(measured, "digest").select(
        "page_id", "payload_bytes", "payload_digest", header_field("WARC-Type").alias("record_type"),
        F.regexp_extract(header_field("WARC-Refers-To"), r"(-?\d+)>", 1).cast("long").alias("refers_to"))
