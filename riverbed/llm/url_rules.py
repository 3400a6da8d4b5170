"""Allow and block rules for URLs, matched by a bit-parallel wildcard automaton.

All patterns are packed side by side into 64-bit words, one bit per character.
A text moves every pattern forward at once: shift the bits, keep those whose
character fits (Shift-And), and let a wildcard's bit stay where it is.  The
automaton runs over a batch of URLs together, one character position at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from riverbed.session import ship_package
from riverbed.sources.tables import read_table

# Host and path beginning of each rule, with its verdict.
RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]
DEFAULT = "allow"
# URLs whose states a task holds at a time.
ROWS = 8192


class GlobSet:
    """Patterns in which ``*`` stands for any characters but a slash and ``**``
    for any at all; everything else stands for itself.  A pattern fits whole texts."""

    def __init__(self, patterns: list[str]) -> None:
        bits: list[tuple[int | None, str]] = []
        starts, self.ends = [], []
        for pattern in patterns:
            starts.append(len(bits))
            bits.append((None, ""))
            text = pattern.encode()
            i = 0
            while i < len(text):
                if text[i:i + 1] == b"*":
                    wide = text[i:i + 2] == b"**"
                    bits[-1] = (bits[-1][0], "all" if wide or bits[-1][1] == "all" else "segment")
                    i += 1 + wide
                else:
                    bits.append((text[i], ""))
                    i += 1
            self.ends.append(len(bits) - 1)
        self.words = -(-len(bits) // 64) or 1
        self.fits, self.stays = (np.zeros((256, self.words), np.uint64) for _ in range(2))
        self.start = np.zeros(self.words, np.uint64)
        for n, (char, stay) in enumerate(bits):
            word, bit = n // 64, np.uint64(1 << n % 64)
            if char is not None:
                self.fits[char, word] |= bit
            if stay:
                self.stays[:, word] |= bit
            if stay == "segment":
                self.stays[ord("/"), word] &= ~bit
        for n in starts:
            self.start[n // 64] |= np.uint64(1 << n % 64)

    def match(self, texts: list[bytes]) -> np.ndarray:
        """One row per text, one column per pattern."""
        sizes = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-sizes, kind="stable")
        offset = (np.cumsum(sizes) - sizes)[order]
        chars = np.frombuffer(b"".join(texts), np.uint8)
        state = np.tile(self.start, (len(texts), 1))
        live = len(texts) - np.searchsorted(sizes[order][::-1], np.arange(sizes.max(initial=0)), "right")
        for at, n in enumerate(live):
            c, old = chars[offset[:n] + at], state[:n]
            moved = old << np.uint64(1)
            moved[:, 1:] |= old[:, :-1] >> np.uint64(63)
            state[:n] = moved & self.fits[c] | old & self.stays[c]
        out = np.empty((len(texts), len(self.ends)), bool)
        ends = np.array(self.ends, np.int64)
        out[order] = state[:, ends // 64] >> (ends % 64).astype(np.uint64) & np.uint64(1)
        return out


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] = RULES, default: str = DEFAULT, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that decides and its ``verdict``.

    A rule is a host and the beginning of a path; it fits that host and its
    subdomains.  The longest rule that fits wins, and of equal ones the first.
    URLs that no rule fits get the ``default`` verdict and no rule.  A null URL,
    or one without ``://``, has an empty host and path.
    """
    ship_package(pages.sparkSession)
    ranked = sorted(rules, key=lambda r: -len(r[0]))
    globs = GlobSet([f"*.{rule}**" for rule, _ in ranked])

    @pandas_udf("int")
    def deciding(urls: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for url in urls:
            texts = [u.encode() for u in url]
            found = [np.zeros(0, int)]
            for at in range(0, len(texts), ROWS):
                fits = globs.match(texts[at:at + ROWS])
                found.append(np.where(fits.any(axis=1), fits.argmax(axis=1), -1) if ranked else np.full(len(fits), -1))
            yield pd.Series(np.concatenate(found))

    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    rest = F.when(F.locate("://", url_col) > 0, F.expr(f"substring(`{url_col}`, locate('://', `{url_col}`) + 3)")).otherwise("")
    parts = pages.select(F.col(id_col).alias("page_id"), F.coalesce(rest, F.lit("")).alias("rest")).select(
        "page_id", F.translate(F.regexp_extract("rest", "^[^/?#]*", 0), upper, lower).alias("host"),
        F.regexp_extract("rest", "^[^/?#]*([^?#]*)", 1).alias("path"))
    judged = parts.withColumn("n", deciding(F.concat(F.lit("."), "host", "path")))
    names, verdicts = (F.array(*[F.lit(r[k]) for r in ranked]).cast("array<string>") for k in (0, 1))
    return judged.select("page_id", "host", "path", F.when(F.col("n") >= 0, F.get(names, F.col("n"))).alias("rule"),
                         F.when(F.col("n") >= 0, F.get(verdicts, F.col("n"))).otherwise(F.lit(default)).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on all pages."""
    return judge_urls(read_table(spark, data_dir, "pages", ["page_id", "url"]))
