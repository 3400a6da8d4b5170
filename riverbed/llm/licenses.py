"""License notices in texts, recognised by conditional compression.

A block that follows a license's wording compresses far better when the
compressor already knows that wording.  Blocks are one or more sentences or lines in a
row, so a notice is found inside a paragraph and over several lines.  Each candidate
block is compressed alone and once with each known wording as dictionary; the wordings
are ranked by how many bytes they save, and the winner is confirmed by comparing the
words.  Names and version numbers must agree, and words that are missing count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.common import small_batches
from riverbed.session import ship_package
from riverbed.sources.tables import read_table

# Usual wordings of license notices, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
                  "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "MIT": "Released under the MIT License. Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files, to deal in the Software without restriction",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License. Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2. This program is free software; you can redistribute it and/or modify it "
               "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3. This program is free software: you can redistribute it and/or modify it "
               "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License. Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License. Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License. Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related rights to this work. Released under CC0 1.0.",
}
# What licenses are called in one-sentence statements, and how those begin.
NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "MIT": ["the MIT License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "ISC": ["the ISC License"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL v3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": ["CC0 1.0"],
}
OPENINGS = ["Licensed under", "Released under", "This work is licensed under"]

GRANT = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
CONDITIONS = ["1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. ",
              "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
              "documentation and/or other materials provided with the distribution. ",
              "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
              "software without specific prior written permission. "]
DISCLAIMER = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, " \
             "THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR " \
             "CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, " \
             "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF " \
             "LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS " \
             "SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
# Whole license texts, and the usual header of files.
FULL_TEXTS = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
            "\"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
            "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
            "Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
            "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY "
            "CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE "
            "OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("BSD-2-Clause", GRANT + "".join(CONDITIONS[:2]) + DISCLAIMER),
    ("BSD-3-Clause", GRANT + "".join(CONDITIONS) + DISCLAIMER),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above "
            "copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH "
            "REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
            "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF "
            "CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."),
    ("Apache-2.0", NOTICES["Apache-2.0"] + " Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
                   "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
                   "governing permissions and limitations under the License."),
]
WORDINGS = [*NOTICES.items(), *FULL_TEXTS, *((license, f"{opening} {name}.") for license, names in NAMES.items() for name in names for opening in OPENINGS)]
# Words that tell licenses apart, beside those with digits; years may differ.
TELLING = set("apache mit bsd isc gnu gpl lgpl agpl lesser affero mozilla mpl cc by by-sa by-nc by-nd by-nc-sa by-nc-nd attribution attribution-sharealike "
              "attribution-noncommercial attribution-noderivs noncommercial sharealike noderivatives".split())
YEAR = re.compile(r"(?:19|20)\d\d(?:-(?:19|20)?\d\d)?$")
HINT = r"(?i)licen[sc]e|redistribut|copyright|creative commons|free of charge|permission to use|\bCC[ -]?(?:BY|0)"
# Share of a block's bytes that its wording must save, and of the words that may differ.
MIN_SAVED = 0.3
MAX_DIFFERENT = 0.2
SENTENCE = re.compile(r"\S.*?(?:[.!?](?=\s+[^\W\d_]|\s*$)|$)")
WORD = re.compile(r"\w+(?:[.-]\w+)*")
FOUND = "doc_id long, start long, end long, license string, saved double, exact boolean, missing array<string>, added array<string>"


def sentences(text: str, reach: int) -> Iterator[list[tuple[int, int, bool]]]:
    """Spans of the sentences around each hint at a license, line by line, and whether they hold the hint.

    A list begins with a line that holds one and goes on for ``reach`` characters
    after the last.
    """
    hint, spans, until = re.compile(HINT), [], -1
    for line in re.finditer(r"[^\n]+", text):
        hinted = hint.search(text, *line.span())
        if hinted or line.start() <= until:
            for part in SENTENCE.finditer(line[0]):
                span = (line.start() + part.start(), line.start() + part.end())
                held = bool(hinted and hint.search(part[0]))
                if held:
                    until = span[1] + reach
                if held or span[0] <= until:
                    spans.append((*span, held))
        elif spans:
            yield spans
            spans, until = [], -1
    if spans:
        yield spans


class Notices:
    """Compressors that know one wording each."""

    def __init__(self, wordings: list[tuple[str, str]]) -> None:
        self.wordings = [(name, WORD.findall(text.lower())) for name, text in wordings]
        self.plain = zstandard.ZstdCompressor(level=3)
        self.known = [zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(
            text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for _, text in wordings]
        self.judge = lru_cache(50_000)(self._judge)
        # A block with more characters differs too much from any wording.
        self.longest = int(1.5 * max((len(text) for _, text in wordings), default=0))
        # So does one whose number of words is near that of none.
        self.counts = {n for _, w in self.wordings for n in range(len(w) * 2) if abs(n - len(w)) <= MAX_DIFFERENT * len(w)}

    def find(self, text: str) -> Iterator[tuple]:
        """Start, end and verdict of each notice in a text.

        Of blocks that overlap, the one wins that has the most words of its
        wording after taking off those that differ."""
        for spans in sentences(text, self.longest):
            found = []
            for i, (start, _, hinted) in enumerate(spans):
                for j in range(i, len(spans) if hinted else i):
                    end = spans[j][1]
                    if j > i and end - start > self.longest:
                        break
                    if verdict := self.judge(text[start:end]):
                        _, _, missing, added = verdict
                        found.append((len(missing) + 2 * len(added) - len(WORD.findall(text[start:end])), i, j, verdict))
            taken, kept = set(), []
            for _, i, j, verdict in sorted(found, key=lambda f: f[:3]):
                if taken.isdisjoint(range(i, j + 1)):
                    taken.update(range(i, j + 1))
                    kept.append((spans[i][0], spans[j][1], verdict))
            yield from sorted(kept, key=lambda k: k[0])

    def _judge(self, block: str) -> tuple | None:
        """License, share saved, and missing and added words, if the block words a license."""
        words = WORD.findall(block.lower())
        if len(words) not in self.counts:
            return None
        data = block.encode()
        alone = len(self.plain.compress(data))
        ranked = sorted(((alone - len(c.compress(data))) / alone, -k) for k, c in enumerate(self.known))[::-1]
        best = None
        for saved, k in ranked:
            if saved < MIN_SAVED or saved < ranked[0][0] - 0.15:
                break
            name, wording = self.wordings[-k]
            differs = differences(words, wording)
            if differs and (best is None or sum(map(len, differs)) < len(best[2]) + len(best[3])):
                best = (name, saved, *differs)
        return best


def differences(words: list[str], wording: list[str]) -> tuple[list[str], list[str]] | None:
    """Words that a block leaves out of a wording and that it adds; null if they are too many or tell licenses apart."""
    if abs(len(words) - len(wording)) > MAX_DIFFERENT * len(wording):
        return None
    parts = [c for c in SequenceMatcher(None, wording, words, autojunk=False).get_opcodes() if c[0] != "equal"]
    missing = [w for _, a, b, _, _ in parts for w in wording[a:b]]
    added = [w for _, _, _, a, b in parts for w in words[a:b]]
    telling = any(w in TELLING or any(c.isdigit() for c in w) and not YEAR.match(w) for w in missing + added)
    return None if telling or len(missing) + len(added) > MAX_DIFFERENT * len(wording) else (missing, added)


def find_licenses(docs: DataFrame, wordings: list[tuple[str, str]] = WORDINGS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every block of a text that words a license notice.

    One row per block: ``doc_id``, ``start`` and ``end`` in characters, the
    ``license``, the share of bytes its wording ``saved``, whether the wording is
    ``exact``, and the words ``missing`` from it or ``added`` to it.  Texts
    without a notice, null and empty ones give no row.
    """
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Notices(wordings)
        for batch in small_batches(batches):
            rows = [(doc, a, b, name, saved, not (missing or added), missing, added)
                    for doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                    for a, b, (name, saved, missing, added) in known.find(text)]
            words = pa.list_(pa.string())
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.bool_(), words, words]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                                             names=["doc_id", "start", "end", "license", "saved", "exact", "missing", "added"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .where(F.col("text").rlike(HINT)).mapInArrow(scan, FOUND)


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents."""
    return find_licenses(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
