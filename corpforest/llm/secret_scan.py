"""Secrets in documents: known patterns, and strings beside sensitive words that nothing explains.

Patterns find assigned passwords and tokens, access key ids and long hexadecimal strings.  Any other
long string near a word like "credential" is a candidate.  Its novelty is what it adds, in bytes, to the
compressed text around it, with a Zstandard compressor that already knows the commonest identifiers of
the corpus.  Names, paths and repeated placeholders add little; a random key cannot be compressed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpforest.llm.words import slices

#: What each kind looks like, which group must have a least length, and that length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
#: One of these stands in every text with an assignment.
ASSIGNED = ("password", "passwd", "secret", "token", "apikey", "api_key")
NOVEL = "novel"
KINDS = (*PATTERNS, NOVEL)

#: A candidate has at least so many characters and a sensitive word shortly before it.  So long a part of it, unlike
#: the parts of paths, dates and hyphenated names, mixes letters and digits.
CANDIDATE_CHARACTERS, MIXED_CHARACTERS = 16, 12
_candidate = re.compile(rf"(?<![A-Za-z0-9+/_=~-])[A-Za-z0-9+/_=~-]{{{CANDIDATE_CHARACTERS},}}")
_mixed = re.compile(rf"(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[A-Za-z0-9]{{{MIXED_CHARACTERS},}}")
SENSITIVE_BEFORE = 48
_sensitive = re.compile(r"pass(?:word|wd|phrase|code)?\b|pwd|secret|token|credential|auth|bearer|signature|"
                        r"(?:api|access|private|account|encryption|signing|ssh|license)[ _-]?key", re.I | re.A)

#: Characters on either side that may explain a candidate.
AROUND = 400
#: Least bytes added for every character.  Random hexadecimal digits need half a byte.
NOVELTY = 0.5
LEVEL = 3
DICTIONARY_IDENTIFIERS = 8_192
#: Names in fewer than one of so many documents explain little, and there is no end of them.
RARE = 10_000


def common_identifiers(docs: DataFrame, text_col: str = "text", most: int = DICTIONARY_IDENTIFIERS) -> list[str]:
    """The ``most`` names that most documents hold, from all documents; made of letters, so no key is one."""
    names = F.regexp_extract_all(F.col(text_col), F.lit(r"\b[A-Za-z_]{4,32}\b"), F.lit(0))
    found = docs.select(F.explode(F.array_distinct(names)).alias("name")).groupBy("name").count()
    found = found.where(F.col("count") * RARE >= docs.count())
    return [r.name for r in found.orderBy(F.desc("count"), "name").limit(most).collect()]


class Novelty:
    """Compressed bytes that strings add to the text around them."""

    def __init__(self, identifiers: list[str]):
        # The commonest stand last, where references to them are shortest.
        raw = " ".join(reversed(identifiers)).encode()
        known = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(raw) >= 8 else None
        self.compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False)

    def added(self, text: str, begin: int, end: int) -> int:
        around = (text[max(0, begin - AROUND):begin] + "\n" + text[end:end + AROUND] + "\n").encode()
        size = lambda data: len(self.compressor.compress(data))
        return size(around + text[begin:end].encode()) - size(around)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, number of the kind, end)`` of all matches of ``PATTERNS`` that are long enough, in order."""
    lowered, found = text.lower(), []
    for number, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        if kind != "assign" or any(word in lowered for word in ASSIGNED):
            found += [(m.start(), number, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(found)


def novel_spans(text: str, known: list[tuple[int, int, int]], novelty: Novelty) -> list[tuple[int, int, int]]:
    """Candidates outside the ``known`` spans that the text around them doesn't explain."""
    found = []
    for m in _candidate.finditer(text):
        begin, end = m.span()
        if (_mixed.search(text, begin, end) and _sensitive.search(text, max(0, begin - SENSITIVE_BEFORE), begin)
                and not any(a < end and begin < b for a, _, b in known)
                and novelty.added(text, begin, end) >= NOVELTY * (end - begin)):
            found.append((begin, len(PATTERNS), end))
    return found


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, secrets`` for every row of ``docs``: an array of ``kind, start, end``, by start and then by kind.

    Positions are code points of the whole text, with the end exclusive.  Spans of different patterns may
    overlap; those of kind ``novel`` overlap none.  Null and empty texts have no secrets, and repeated rows
    each have theirs.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    names = docs.sparkSession.sparkContext.broadcast(common_identifiers(docs))
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty(names.value)
        for batch in batches:
            for part in slices(batch, "text"):
                found = []
                for text in part.column("text"):
                    text = text.as_py() or ""
                    known = pattern_spans(text)
                    own = sorted(known + novel_spans(text, known, novelty))
                    found.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in own])
                yield pa.record_batch([part.column("id"), pa.array(found, spans)], ["id", "secrets"])

    return docs.mapInArrow(scan, f"id {docs.schema['id'].dataType.simpleString()}, "
                                 "secrets array<struct<kind:string,start:bigint,end:bigint>>").withColumnRenamed("id", id_col)
