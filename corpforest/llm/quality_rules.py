"""Rule-based quality filtering as a short-circuit cascade.

Each rule looks at whole texts and rejects some.  On a sample, every rule's time and
rejections are measured; the cascade then runs the rules by rejections per second, and each
rule sees only the texts that all earlier ones kept.  What was measured once is kept for later rules.
The order changes the cost, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpforest.llm.labelled import hash_sample
from corpforest.llm.words import SPACE_SEPARATED, Words, mix, ngrams, slices, split_words, text_bytes

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SAMPLE_DOCUMENTS = 2_000

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_LINE = np.ones(256, dtype=bool)
_LINE[ord("\n")] = False
_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[65:91] = True
_SMALL = np.zeros(256, dtype=bool)
_SMALL[97:123] = True
_BEGINS_CHARACTER = np.ones(256, dtype=bool)
_BEGINS_CHARACTER[0x80:0xC0] = False


def _repeats(doc: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by document and value, and where a value equals the one before it in that order."""
    keys = hashes ^ mix(doc.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    return order, np.concatenate([[False], keys[order][1:] == keys[order][:-1]]) if len(order) else order.astype(bool)


class Texts:
    """Several whole texts with measures that are taken when first asked for and then kept."""

    def __init__(self, texts: pa.Array, taken: dict[str, np.ndarray] | None = None):
        self.texts = texts
        self.taken = {} if taken is None else taken

    def __getitem__(self, measure: str) -> np.ndarray:
        """A number for each text, by the name of one of ``MEASURES``."""
        if measure not in self.taken:
            self.taken[measure] = MEASURES[measure](self)
        return self.taken[measure]

    def only(self, kept: np.ndarray) -> Texts:
        """Some of the texts, with what is known about them."""
        return self if kept.all() else Texts(self.texts.filter(pa.array(kept)), {k: v[kept] for k, v in self.taken.items()})

    @cached_property
    def words(self) -> Words:
        return split_words(self.texts, SPACE_SEPARATED, lower=False)

    @cached_property
    def lines(self) -> Words:
        """Lines that hold a word."""
        lines = split_words(self.texts, _LINE, lower=False)
        upto = np.searchsorted(self.words.start, lines.end)
        full = upto > np.searchsorted(self.words.start, lines.start)
        first = np.concatenate([[0], np.cumsum(full)])[lines.first]
        return Words(lines.data, lines.offsets, lines.start[full], lines.end[full], first, lines.hash[full])

    def count(self, characters: np.ndarray) -> np.ndarray:
        """Bytes of a class in each text."""
        data, offsets = text_bytes(self.texts)
        return np.diff(np.concatenate([[0], np.cumsum(characters[data], dtype=np.int64)])[offsets])


def _repeated_lines(t: Texts) -> np.ndarray:
    """Lines with a word that equal an earlier line."""
    doc = t.lines.doc
    order, again = _repeats(doc, t.lines.hash)
    return np.bincount(doc[order][again], minlength=len(t.texts))


def _repeated_words(t: Texts) -> np.ndarray:
    """Words inside 3-word windows that the text holds at least twice."""
    doc, windows = t.words.doc, ngrams(t.words.hash, 3)
    at = np.nonzero(doc[2:] == doc[:-2])[0]
    order, again = _repeats(doc[at], windows[at])
    again[:-1] |= again[1:]
    inside = np.zeros(len(doc), dtype=bool)
    for k in range(3):
        inside[at[order][again] + k] = True
    return np.bincount(doc[inside], minlength=len(t.texts))


MEASURES: dict[str, Callable[[Texts], np.ndarray]] = {
    "n_words": lambda t: t.words.counts,
    "word_chars": lambda t: t.count(SPACE_SEPARATED & _BEGINS_CHARACTER),
    "n_symbols": lambda t: t.count(_SYMBOL),
    "n_dup_lines": _repeated_lines,
    "n_repeat_words": _repeated_words,
    "n_lines": lambda t: t.lines.counts,
    "capitals": lambda t: t.count(_CAPITAL),
    "small_letters": lambda t: t.count(_SMALL),
}
#: Measures that are returned for every document.
REPORTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

Rule = Callable[[Texts], np.ndarray]


def many_symbols(t: Texts) -> np.ndarray:
    """Markup, tables and decoration: more than one symbol for every three words."""
    return 3 * t["n_symbols"] > t["n_words"]


def mostly_capitals(t: Texts) -> np.ndarray:
    """Shouted texts: of the letters a-z, more than three in ten are capitals."""
    return 10 * t["capitals"] > 3 * (t["capitals"] + t["small_letters"])


def repeated_lines(t: Texts) -> np.ndarray:
    """More than a third of the lines are repeats of earlier ones."""
    return 3 * t["n_dup_lines"] > t["n_lines"]


def odd_word_length(t: Texts) -> np.ndarray:
    """Words of fewer than 2 or more than 20 characters on average are no prose."""
    return (t["word_chars"] < 2 * t["n_words"]) | (t["word_chars"] > 20 * t["n_words"])


RULES: dict[str, Rule] = {r.__name__: r for r in (many_symbols, mostly_capitals, repeated_lines, odd_word_length)}


def order_rules(texts: DataFrame, rules: dict[str, Rule], known: Sequence[str], sample: int = SAMPLE_DOCUMENTS) -> list[str]:
    """Rule names by rejections per second of work on about ``sample`` texts, best first.

    ``known`` measures are there before any rule runs and cost nothing.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = dict.fromkeys(rules, 0.0), dict.fromkeys(rules, 0)
        for batch in batches:
            for part in slices(batch, "text"):
                given = Texts(part.column("text"))
                free = {name: given[name] for name in known}
                for name, rule in rules.items():
                    began = time.perf_counter()
                    rejected[name] += int(rule(Texts(part.column("text"), dict(free))).sum())
                    seconds[name] += time.perf_counter() - began
        yield pa.record_batch([pa.array(list(rules)), pa.array(list(seconds.values())),
                               pa.array(list(rejected.values()), pa.int64())], ["rule", "seconds", "rejected"])

    rows = (hash_sample(texts, sample).select("text").mapInArrow(measure, "rule string, seconds double, rejected bigint")
            .groupBy("rule").agg((F.sum("rejected") / F.greatest(F.sum("seconds"), F.lit(1e-9))).alias("gain"))
            .collect())
    gain = {r.rule: r.gain for r in rows}
    return sorted(rules, key=lambda name: -gain.get(name, 0.0))


def judge_documents(docs: DataFrame, text_col: str = "text", rules: dict[str, Rule] | None = None,
                    min_words: int = MIN_WORDS, max_repeated: int = MAX_REPEATED_PERCENT,
                    measures: bool = True) -> DataFrame:
    """``docs`` with the measures and the verdict of the quality rules.

    Added columns: ``n_words, word_chars`` (characters in words), ``n_symbols, n_dup_lines,
    n_repeat_words``, ``base_failed`` (fewer than ``min_words`` words, or more than
    ``max_repeated`` percent of them in repeated 3-word windows) and ``kept``.  Words are split
    at white space.  A null or empty text has no words and fails; repeated rows are judged alike, and very long
    texts as a whole.  Other columns stay as they are; any named like an added one is replaced.  Without
    ``measures`` only ``kept`` is added, and nothing is measured that no rule asks for.
    """
    rules = RULES if rules is None else rules
    added = {**dict.fromkeys(REPORTED, "bigint"), "base_failed": "boolean"} if measures else {}
    added["kept"] = "boolean"
    first = REPORTED if measures else ("n_words", "n_repeat_words")
    docs = docs.drop(*(c for c in added if c != text_col))
    row = F.struct(*(c for c in docs.columns if c != text_col)).alias("row")
    order = order_rules(docs.select(F.col(text_col).alias("text"), row), rules, first) if rules else []

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                texts = Texts(part.column(text_col))
                known = [texts[name] for name in first]
                failed = (texts["n_words"] < min_words) | (100 * texts["n_repeat_words"] > max_repeated * texts["n_words"])
                kept, left = ~failed, texts.only(~failed)
                for name in order:
                    if not len(left.texts):
                        break
                    good = ~rules[name](left)
                    kept[np.nonzero(kept)[0][~good]] = False
                    left = left.only(good)
                columns = [*(pa.array(m, pa.int64()) for m in known), pa.array(failed)] if measures else []
                yield pa.RecordBatch.from_arrays([*part.columns, *columns, pa.array(kept)], [*part.schema.names, *added])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(judge, f"{types}, " + ", ".join(f"{c} {t}" for c, t in added.items()))
