"""Archive web pages as WARC files, with repeated payloads stored once."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillbook.llm import warc
from tillbook.llm.storage import stored

#: Shorter payloads are always stored in full.
MIN_REVISIT_BYTES = 100


def archive_records(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """A WARC record for each row of ``pages`` (page_id, url, html).

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES``, the one with
    the smallest id is the response and the others revisit it.  Only digests are
    compared; a payload that very many pages share is counted per task first.  A
    null html is an empty payload.  A page without an id revisits the response
    like any other, or is a response if no page of its payload has an id.
    """
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", html.alias("payload")).withColumns({
        "digest": F.sha2("payload", 256), "payload_length": F.length("payload").cast("bigint")})
    repeated = stored(
        pages.where(F.col("payload_length") >= MIN_REVISIT_BYTES).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 AND first IS NOT NULL")
        .select("digest", "first"), "repeated-payloads")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))

    def name(column: str):
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    return pages.join(repeated, "digest", "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        name("page_id").alias("record_id"), F.col("url").alias("target_uri"), F.lit(date).alias("date"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.when(revisit, name("first")).alias("refers_to"),
        "payload_length", F.when(~revisit, F.col("payload")).alias("payload"))


def write_archive(pages: DataFrame, path: str, level: int = 6) -> None:
    """Write the pages' records as ``.warc.gz`` files under the path."""
    warc.register(pages.sparkSession)
    archive_records(pages).write.format("warc").mode("append").option("level", level).save(path)
