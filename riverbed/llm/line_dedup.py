"""Deleting repeated runs of lines, found by winnowing.

Each document is the sequence of its lines' hashes.  Every window of ``window``
consecutive lines picks its smallest hash as a fingerprint, so two places that
share a run of that many lines always share a fingerprint.  Fingerprints that
occur once end there.  For the others, the windows around them are matched in
full, which extends a match both ways line by line: neighbouring windows that
match join into one run.  A long line is a window by itself too, so it matches
whatever stands around it.  A window is compared with its earliest occurrence
only, so a passage in a million documents gives a million rows and no pairs.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.common import stored
from riverbed.sources.tables import read_table

WINDOW = 2
# A line of this many words hardly occurs twice by chance.  Bytes count for
# scripts that put no spaces between words.
LONG_WORDS, LONG_BYTES = 8, 100

# White space around a line, such as the end of one that was written with CRLF.
TRIMMED = r"btrim(x, ' \t\r\f\u000B')"

# Position and hash of each line that is not blank, and whether it is long.
LINES = f"""filter(transform(split(text, '\\n'), (x, i) -> struct(i as at, xxhash64(x) as h, {TRIMMED} = '' as blank,
                   octet_length({TRIMMED}) >= {LONG_BYTES} or size(split({TRIMMED}, '\\\\s+')) >= {LONG_WORDS} as long)),
                   x -> not x.blank)"""


def _windows(docs: DataFrame, window: int) -> DataFrame:
    """Windows of ``window`` lines, and of each long line alone: ``id``, ``i``
    (number of the window's first line, blank lines not counted), the line
    numbers ``at`` in the text, the hashes of its lines as ``key`` and its
    fingerprint's line number ``pick`` and hash."""
    lines = stored(docs.select("id", F.expr(LINES).alias("lines")).where(F.size("lines") > 0)
                   .select("id", F.col("lines.at").alias("at"), F.col("lines.h").alias("h"), F.col("lines.long").alias("long")), "line-hashes")
    spans = F.expr(f"""filter(flatten(transform(h, (x, i) -> array(struct(i as i, {window} as n), struct(i as i, if(long[i], 1, 0) as n)))),
                              s -> s.n > 0 and s.i + s.n <= size(h))""")
    starts = lines.select("id", "at", "h", F.explode(spans).alias("s"))
    key, at = (F.slice(c, F.col("s.i") + 1, F.col("s.n")) for c in ("h", "at"))
    return starts.select("id", "s.i", at.alias("at"), key.alias("key"), F.array_min(key).alias("pick_hash")) \
        .withColumn("pick", F.col("i") + F.array_position("key", F.col("pick_hash")))


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``id`` and ``runs`` of each document with lines that repeat earlier ones.

    A run is an inclusive range of line numbers: a long line, or at least
    ``window`` lines, that occur in the same order earlier, in a document with a
    smaller id or further up in the same one.  Blank lines neither count nor break a run.
    With ``window=1`` every repeated line is a run, however short.
    """
    windows = _windows(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), window)
    repeated = windows.select("id", "pick", "pick_hash").distinct().groupBy("pick_hash").count() \
        .where("count > 1").select("pick_hash")
    matched = windows.join(repeated, "pick_hash").select("id", "i", "at", "key")
    matched = stored(matched, "line-matches")
    earliest = matched.groupBy("key").agg(F.min(F.struct("id", "i")).alias("source"), F.count("*").alias("n")) \
        .where("n > 1").select("key", "source")
    later = matched.join(earliest, "key").where(~F.struct("id", "i").eqNullSafe(F.col("source")))
    covered = F.expr("transform(at, (x, k) -> struct(i + k as i, x as at))")
    found = later.groupBy("id").agg(F.sort_array(F.flatten(F.collect_list(covered))).alias("w"))
    begins = F.expr("filter(w, (x, k) -> k = 0 or x.i > w[k - 1].i + 1)")
    ends = F.expr("filter(w, (x, k) -> k = size(w) - 1 or w[k + 1].i > x.i + 1)")
    return found.select("id", begins.alias("b"), ends.alias("e")) \
        .select("id", F.expr("transform(b, (x, k) -> struct(x.at as first, e[k].at as last))").alias("runs"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        window: int = WINDOW) -> DataFrame:
    """``docs`` with later repeats of line runs cut out of the text.

    Adds ``line_runs`` (the deleted ranges of line numbers) and
    ``lines_removed``, replacing columns of these names.  The first occurrence
    of a run stays.  Null texts stay null, rows without an id are unchanged,
    rows with the same id and text are treated alike, and a text that only
    repeats others becomes empty.
    """
    runs = repeated_runs(docs, id_col, text_col, window).select(F.col("id").alias("__id"), F.col("runs").alias("__runs"))
    others = [c for c in docs.columns if c not in (text_col, "line_runs", "lines_removed")]
    split = docs.select(*others, F.split(text_col, "\n").alias("__lines"))
    joined = split.join(runs.hint("shuffle_hash"), F.col(id_col) == F.col("__id"), "left") \
        .withColumn("__runs", F.coalesce("__runs", F.array().cast("array<struct<first:int,last:int>>")))
    kept = F.expr("""flatten(zip_with(
        concat(array(0), transform(__runs, r -> r.last + 1)), concat(__runs.first, array(size(__lines))),
        (a, b) -> slice(__lines, a + 1, b - a)))""")
    text = F.when(F.size("__runs") == 0, F.array_join("__lines", "\n")).otherwise(F.array_join(kept, "\n"))
    removed = F.expr("aggregate(__runs, 0, (n, r) -> n + r.last - r.first + 1)")
    return joined.withColumns({text_col: text, "line_runs": F.col("__runs"), "lines_removed": removed}) \
        .select(*[c for c in docs.columns if c not in ("line_runs", "lines_removed")], "line_runs", "lines_removed")


def cleaned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the line runs that repeat earlier ones."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Corpus stage: cut repeated line runs; ``n_chars`` follows the new text.
    All other columns stay as they are, whatever their names."""
    own = {c: f"__own_{c}" for c in ("line_runs", "lines_removed") if c in docs.columns}
    out = drop_repeated_lines(docs.withColumnsRenamed(own))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(kind))
    return out.drop("line_runs", "lines_removed").withColumnsRenamed({v: k for k, v in own.items()}).select(*docs.columns)
