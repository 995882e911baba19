"""Fill-in-the-middle training texts: a document cut at two random unit ends and put in another order.

The unit ends of a text are kept as a compressed set of positions, in containers of 65,536 each: a
sorted array where there are few, a bitmap where there are many, and runs where they lie side by side.
The position of the k-th end is found by a search over the containers' cumulative sizes and a selection
inside one container, so cuts in texts of any length cost the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpforest.llm.words import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of a hundred documents, so many stay as they are, and of a hundred others so many put the suffix first.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

CONTAINER = 1 << 16


@dataclass
class ArrayContainer:
    """Few positions, in order."""

    values: np.ndarray

    def select(self, k: int) -> int:
        return int(self.values[k])


@dataclass
class BitmapContainer:
    """One bit for every position, and how many are set before each byte."""

    bits: np.ndarray
    before: np.ndarray

    def select(self, k: int) -> int:
        byte = int(np.searchsorted(self.before, k, "right")) - 1
        inside = np.nonzero(np.unpackbits(self.bits[byte:byte + 1], bitorder="little"))[0]
        return 8 * byte + int(inside[k - self.before[byte]])


@dataclass
class RunContainer:
    """Runs of consecutive positions, and how many positions lie before each run."""

    begin: np.ndarray
    before: np.ndarray

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, "right")) - 1
        return int(self.begin[run]) + k - int(self.before[run])


def _container(inside: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for the true places of ``inside``: 2 bytes a position, 4 a run or one bit a place."""
    begin = np.nonzero(inside & ~np.concatenate([[False], inside[:-1]]))[0]
    count = int(np.count_nonzero(inside))
    if 4 * len(begin) < min(2 * count, CONTAINER // 8):
        upto = np.concatenate([[0], np.cumsum(inside)])
        return RunContainer(begin.astype(np.uint16), upto[begin].astype(np.int32))
    if 2 * count <= CONTAINER // 8:
        return ArrayContainer(np.nonzero(inside)[0].astype(np.uint16))
    bits = np.packbits(inside, bitorder="little")
    return BitmapContainer(bits, np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int32)[:-1]]))


class BoundarySet:
    """A set of positions that finds its k-th member fast."""

    def __init__(self, inside: np.ndarray):
        """``inside`` tells of every position from 0 on whether it belongs to the set."""
        parts = [inside[at:at + CONTAINER] for at in range(0, len(inside), CONTAINER)]
        self.containers = [_container(p) for p in parts]
        self.upto = np.cumsum([np.count_nonzero(p) for p in parts], dtype=np.int64)

    def __len__(self) -> int:
        return int(self.upto[-1]) if len(self.upto) else 0

    def select(self, k: int) -> int:
        """The member with ``k`` others before it."""
        c = int(np.searchsorted(self.upto, k, "right"))
        return c * CONTAINER + self.containers[c].select(k - (int(self.upto[c - 1]) if c else 0))


def unit_ends(text: str) -> BoundarySet:
    """Where units end, in code points, and 0.  A unit is a run of the letters A-Z and a-z or any other code point."""
    wide = not text.isascii()
    codes = np.frombuffer(text.encode("utf-32-le" if wide else "ascii"), np.uint32 if wide else np.uint8)
    letter = (codes | 32) - codes.dtype.type(97) < 26
    ends = np.ones(len(codes) + 1, dtype=bool)
    ends[1:-1] = ~(letter[1:] & letter[:-1])
    return BoundarySet(ends)


def rearrange(text: str, draws: list[int], plain_percent: int = PLAIN_PERCENT,
              suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> tuple[int, str, int | None, int | None, str]:
    """Units of the text, its form, characters of prefix and middle, and the training text."""
    ends = unit_ends(text)
    units = len(ends) - 1
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= 100 - plain_percent:
        return units, "plain", None, None, text
    first, second = (ends.select(k) for k in sorted(d % (units + 1) for d in draws[:2]))
    prefix, middle, suffix = PREFIX + text[:first], MIDDLE + text[first:second], SUFFIX + text[second:]
    if draws[3] % 100 < suffix_first_percent:
        return units, "spm", first, second - first, suffix + prefix + middle
    return units, "psm", first, second - first, prefix + suffix + middle


def restore_text(output: Column, form: Column) -> Column:
    """The document that a training text was made of."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))  # nothing stands before the first mark
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """``id_col, n_units, form, prefix_chars, middle_chars, output`` for every row of ``docs``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain`` (the text as it is).  Cuts
    and form follow from a hash of ``seed`` and the id alone, so every run and every copy of a row gives the same,
    and another seed gives other cuts.  Null and empty texts, and those that hold a mark, are plain, and a plain
    text has null for both lengths.  A null id counts as an empty one.  Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = F.array(*(F.conv(F.substring(digest, at, 8), 16, 10).cast("bigint") for at in (1, 9, 17, 25)))
    added = {"n_units": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(),
             "output": pa.string()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                made = [rearrange(text.as_py() or "", own, plain_percent, suffix_first_percent)
                        for text, own in zip(part.column("text"), part.column("draws").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *(pa.array(c, kind) for c, kind in zip(zip(*made), added.values()))], ["id", *added])

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), draws.alias("draws"))
    return docs.mapInArrow(cut, f"id {docs.schema['id'].dataType.simpleString()}, n_units bigint, form string, "
                                "prefix_chars bigint, middle_chars bigint, output string").withColumnRenamed("id", id_col)
