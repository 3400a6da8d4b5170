"""Fixity audits of WARC archives with Merkle trees.

Every record is hashed, then every range of offsets from the hashes in it, and
so on up to one root per file.  Two replicas are compared from the roots down,
and only below ranges that differ, so the audit of a sound copy reads one hash
per file and damage is traced to its records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.llm.common import stored

# Bytes of an archive file, of a lowest range, and ranges under one node.
FILE_BYTES = 16_000_000
RANGE_BYTES = 65_536
FANOUT = 16


def warc_record(record_id: Column, url: Column, html: Column) -> Column:
    """The bytes of one WARC resource record; nulls count as empty."""
    body = F.coalesce(html, F.lit(""))
    head = F.concat(F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(record_id.cast("string"), F.lit("")),
                    F.lit(">\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(head, body, F.lit("\r\n\r\n"))


def archive_files(pages: DataFrame) -> int:
    """How many files of ``FILE_BYTES`` the pages fill."""
    total = pages.agg(F.sum(F.octet_length(warc_record(F.col("page_id"), F.col("url"), F.col("html"))))).first()[0]
    return max(1, -(-(total or 0) // FILE_BYTES))


def archive_index(pages: DataFrame, files: int) -> DataFrame:
    """Where each page's record lies in an archive of ``files`` files, and its hash.

    One row per record: ``file``, ``offset``, ``length``, ``page_id``,
    ``digest``.  Records are hashed where they are read; only this index moves.
    """
    record = warc_record(F.col("page_id"), F.col("url"), F.col("html"))
    rows = pages.select(F.pmod(F.xxhash64("page_id"), F.lit(files)).alias("file"), "page_id", record.alias("record")) \
        .select("file", "page_id", F.octet_length("record").cast("long").alias("length"), F.sha2("record", 256).alias("digest"))
    before = F.expr("sum(length) over (partition by file order by page_id, digest rows between unbounded preceding and current row) - length")
    return stored(rows.select("file", before.alias("offset"), "length", "page_id", "digest"), "archive-index")


def merkle_tree(index: DataFrame, top: int) -> list[DataFrame]:
    """``file``, ``node`` and ``digest`` of each level, from ranges of offsets up
    to one root per file; ``top`` is the number of the last range."""
    below = index.select("file", F.floor(F.col("offset") / RANGE_BYTES).alias("node"), F.col("offset").alias("at"), "digest")
    levels = []
    while True:
        parts = F.array_sort(F.collect_list(F.struct("at", "digest")))
        text = F.array_join(F.transform(parts, lambda p: F.concat_ws(":", p["at"].cast("string"), p["digest"])), "\n")
        levels.append(stored(below.groupBy("file", "node").agg(F.sha2(text, 256).alias("digest")), "merkle-level"))
        if top == 0:
            return levels
        top //= FANOUT
        below = levels[-1].select("file", F.floor(F.col("node") / FANOUT).alias("node"), F.col("node").alias("at"), "digest")


def _differing(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    return a.withColumnRenamed("digest", "d1").join(b.withColumnRenamed("digest", "d2"), keys, "full").where("not (d1 <=> d2)")


def _paired(records: DataFrame, keys: list[str]) -> DataFrame:
    """Pairs the records of both copies that agree in ``keys``, in the order of
    their offsets ``o1`` and ``o2``; one without a partner has a null."""
    order = Window.partitionBy(*keys, F.col("o1").isNull()).orderBy("o1", "o2")
    return records.withColumn("k", F.row_number().over(order)).groupBy(*keys, "k").agg(F.max("o1").alias("o1"), F.max("o2").alias("o2"))


def locate_damage(index: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which a replica differs from the archive it copies.

    Both are indexes as :func:`archive_index` gives them.  Returns ``file``,
    ``offset``, ``page_id`` and ``damage``: ``changed``, ``missing`` from the
    replica, ``extra`` in it, or ``shifted``, which is sound but lies elsewhere
    because a record before it was lost, added or changed its length.  Equal replicas and empty archives give no row.
    """
    top = max((x.agg(F.max("offset")).first()[0] or 0) // RANGE_BYTES for x in (index, replica))
    ours, theirs = merkle_tree(index, top), merkle_tree(replica, top)
    bad = _differing(ours[-1], theirs[-1], ["file", "node"]).select("file", "node")
    for a, b in zip(ours[-2::-1], theirs[-2::-1], strict=True):
        a, b = (x.withColumn("up", F.floor(F.col("node") / FANOUT))
                .join(bad.withColumnRenamed("node", "up"), ["file", "up"], "left_semi").drop("up") for x in (a, b))
        bad = stored(_differing(a, b, ["file", "node"]).select("file", "node"), "merkle-mismatch")
    a, b = (x.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES)).join(bad, ["file", "node"], "left_semi")
            .select("file", "page_id", "digest", F.col("offset").alias(name)) for x, name in ((index, "o1"), (replica, "o2")))
    records = a.unionByName(b, allowMissingColumns=True)
    # Equal records first, wherever they lie; what is left is paired by its page.
    moved = stored(_paired(records, ["file", "page_id", "digest"]).where("not (o1 <=> o2)"), "moved-records")
    shifted = moved.where("o1 is not null and o2 is not null").select("file", F.col("o1").alias("offset"), "page_id", F.lit("shifted").alias("damage"))
    damage = F.when(F.col("o2").isNull(), "missing").when(F.col("o1").isNull(), "extra").otherwise("changed")
    return _paired(moved.where("o1 is null or o2 is null"), ["file", "page_id"]) \
        .select("file", F.coalesce("o1", "o2").alias("offset"), "page_id", damage.alias("damage")).unionByName(shifted)
