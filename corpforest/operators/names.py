"""Company names that are equal or nearly so: pairs within two edits, without comparing all names.

Two short names within two edits become equal when at most two characters are deleted from
each, so every name is listed under all it can become.  That is too much for long names, whose quarters serve
instead: two edits leave at least two of them whole, moved by two places at most.  Either way only names
that share an entry are compared.  Names are made distinct first, so a very common one costs no more than a rare one.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2
#: Names of up to so many characters are compared by deletions, longer ones by quarters.
SHORT = 40
QUARTERS = 4


def name_keys(relations: DataFrame) -> DataFrame:
    """``key, companies``: each upper-cased name without outer white space, and its number of company ids."""
    key = F.upper(F.regexp_replace("name", r"(?U)^\s+|\s+$", ""))
    return relations.where(F.col("company_id").isNotNull()).select("company_id", key.alias("key")).where(
        "key != ''").groupBy("key").agg(F.count_distinct("company_id").alias("companies"))


def _after_deletions(keys: DataFrame) -> DataFrame:
    """``key, entry``: a hash of the key with none, one or two characters deleted."""
    # A second deletion never lies before the first, so each pair of characters is deleted once.
    once = """transform(sequence(1, length(key)), i -> struct(i, concat(left(key, i - 1), substr(key, i + 1)) as word))"""
    twice = f"""flatten(transform({once}, w -> transform(filter(sequence(0, length(w.word)), j -> j >= w.i),
                j -> concat(left(w.word, j - 1), substr(w.word, j + 1)))))"""
    words = f"concat(array(key), transform({once}, w -> w.word), {twice})"
    return keys.select("key", F.explode(F.expr(f"array_distinct(transform({words}, w -> xxhash64(w)))")).alias("entry"))


def _entry(size: str, text: str, quarters: str, shifts: tuple[str, str]) -> str:
    """Hash of two quarters of a name of ``size`` characters, looked up in ``text``; NULL outside of it."""
    parts, inside = [], []
    for k, shift in enumerate(shifts):
        begin, end = (f"(({quarters}[{k}] + {e}) * {size} div {QUARTERS})" for e in (0, 1))
        parts.append(f"substr({text}, int({begin} + 1 + {shift}), int({end} - {begin}))")
        inside.append(f"{begin} + {shift} >= 0 and {end} + {shift} <= length({text})")
    return f"if({' and '.join(inside)}, xxhash64({size}, {quarters}, {', '.join(parts)}), null)"


def _whole_quarters(keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``key, entry`` of each pair of quarters, and of every place where a similar name may have them."""
    pairs = [list(p) for p in combinations(range(QUARTERS), 2)]
    moves = range(-MOST_EDITS, MOST_EDITS + 1)
    shifts = [[a, b] for a in moves for b in moves if abs(a - b) <= MOST_EDITS]
    keys = keys.withColumn("quarters", F.explode(F.lit(pairs)))
    own = keys.select("key", F.expr(_entry("length(key)", "key", "quarters", ("0", "0"))).alias("entry"))
    asked = keys.withColumn("size", F.explode(F.transform(F.lit(list(moves)), lambda m: m + F.length("key")))).withColumn(
        "shift", F.explode(F.lit(shifts)))
    asked = asked.select("key", F.expr(_entry("size", "key", "quarters", ("shift[0]", "shift[1]"))).alias("entry"))
    return own, asked.where(F.col("entry").isNotNull()).distinct()


def similar_names(relations: DataFrame) -> DataFrame:
    """``name_a, name_b, distance, companies_a, companies_b``: names at most two edits apart.

    Names are upper-cased and lose outer white space; NULL and blank ones take no part.  A name that two or
    more companies have is listed with itself at distance 0.  An edit inserts, deletes or replaces one character.
    """
    keys = name_keys(relations)
    short = _after_deletions(keys.where(F.length("key") <= SHORT + MOST_EDITS))
    own, asked = _whole_quarters(keys.where(F.length("key") > SHORT))
    candidates = [left.withColumnRenamed("key", "name_a").join(right.withColumnRenamed("key", "name_b"), "entry")
                  .where(F.col("name_a") != F.col("name_b")) for left, right in ((short, short), (own, asked))]
    pairs = candidates[0].where("name_a < name_b").unionByName(candidates[1].select(
        "entry", F.least("name_a", "name_b").alias("name_a"), F.greatest("name_a", "name_b").alias("name_b")))
    near = pairs.select("name_a", "name_b").distinct().withColumn(
        "distance", F.levenshtein("name_a", "name_b", MOST_EDITS)).where("distance >= 0")
    a, b = (keys.select(F.col("key").alias(f"name_{s}"), F.col("companies").alias(f"companies_{s}")) for s in "ab")
    same = keys.where("companies > 1").select(F.col("key").alias("name_a"), F.col("key").alias("name_b"),
                                              F.lit(0).alias("distance"), F.col("companies").alias("companies_a"),
                                              F.col("companies").alias("companies_b"))
    return near.join(a, "name_a").join(b, "name_b").select(same.columns).unionByName(same)
