"""Toxicity scores from gradient-boosted trees over a few dense text features.

The lexicon is learned: words and word beginnings that are far commoner in labelled toxic texts
than in clean ones, whatever the language.  Trees weigh its density, how close its words stand to
"you", capitals, punctuation and obfuscated spellings; isotonic regression on labelled rows that
the trees have not seen turns their output into probabilities.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpforest.llm.labelled import SAMPLE_ROWS, labelled_sample
from corpforest.session import materialize

LEXICON_TERMS = 2_000
#: Least log-likelihood ratio of a lexicon term against chance.
EVIDENCE = 25.0
PREFIXES = range(4, 9)
NEAR_WORDS = 5
#: Second-person words of some common languages.
SECOND_PERSON = frozenset("you your yours u ur tu te toi vous votre vos du dich dir dein deine sie ihr "
                          "tú ti usted ustedes vosotros tus".split())

_word = re.compile(r"[^\W_]+(?:[*@$0-9!|]+[^\W_]+)*")
_odd_spelling = re.compile(r"[^\W\d_][\d*@$!|]+[^\W\d_]")
FEATURES = ("density", "hits", "distinct_hits", "near_you", "capitals", "punctuation", "obfuscated", "length")


def _terms(word: str) -> list[str]:
    """What the lexicon may hold of a word: the word itself, marked by a full stop, and its beginnings."""
    return [word + ".", *(word[:k] for k in PREFIXES if k < len(word))]


def learn_lexicon(sample: DataFrame, most: int = LEXICON_TERMS) -> frozenset[str]:
    """The strongest terms of toxic texts in ``sample`` (``text, label``), by their counts of documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {0.0: Counter(), 1.0: Counter()}
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                words = set(_word.findall((text or "").lower()))
                found[label].update({t for w in words for t in _terms(w)})
            terms = list(found[1.0])  # a term of clean texts alone is never chosen, so its count is not needed
            clean_only = [t for t in found[0.0] if t not in found[1.0]]
            yield pa.record_batch([
                pa.array(terms + clean_only, pa.string()),
                pa.array([found[1.0][t] for t in terms] + [0] * len(clean_only), pa.int64()),
                pa.array([found[0.0][t] for t in terms + clean_only], pa.int64())], ["term", "toxic", "clean"])

    sizes = sample.groupBy("label").count().collect()
    total = {r.label: r["count"] for r in sizes}
    toxic, clean = total.get(1.0, 0), total.get(0.0, 0)
    if not toxic or not clean:
        return frozenset()
    counts = sample.select("text", "label").mapInArrow(count, "term string, toxic bigint, clean bigint")
    a, b = F.col("toxic"), F.col("clean")
    part = lambda n, size: F.when(n > 0, n * F.log(n * (toxic + clean) / ((a + b) * size))).otherwise(0.0)
    evidence = 2 * (part(a, toxic) + part(b, clean))
    rows = (counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .where((a * clean > 10 * b * toxic) & (evidence > EVIDENCE))
            .orderBy(evidence.desc(), "term").limit(most).collect())
    return frozenset(r.term for r in rows)


def text_features(text: str | None, lexicon: frozenset[str]) -> list[float]:
    """The values of ``FEATURES`` for one text; all 0 if it has no words."""
    text = text or ""
    words = _word.findall(text)
    if not words:
        return [0.0] * len(FEATURES)
    lower = [w.lower() for w in words]
    known = {w: any(t in lexicon for t in _terms(w)) for w in set(lower)}
    hits = [i for i, w in enumerate(lower) if known[w]]
    near = sum(any(w in SECOND_PERSON for w in lower[max(0, i - NEAR_WORDS):i + NEAR_WORDS + 1]) for i in hits)
    odd = sum(bool(_odd_spelling.search(w)) for w in set(words))
    return [len(hits) / len(words), float(len(hits)), float(len({lower[i] for i in hits})), near / max(len(hits), 1),
            sum(w.isupper() and len(w) > 1 for w in words) / len(words), (text.count("!") + text.count("?")) / len(words),
            odd / len(words), math.log1p(len(words))]


def _with_features(texts: DataFrame, lexicon: frozenset[str]) -> DataFrame:
    """``texts`` without its column ``text`` but with a column for every feature."""
    kept = [f for f in texts.schema if f.name != "text"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(t.as_py(), lexicon) for t in batch.column("text")]
            columns = list(zip(*rows)) if rows else [[]] * len(FEATURES)
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept),
                                              *(pa.array(c, pa.float64()) for c in columns)],
                                             [*(f.name for f in kept), *FEATURES])

    types = [f"{f.name} {f.dataType.simpleString()}" for f in kept] + [f"{f} double" for f in FEATURES]
    return texts.mapInArrow(measure, ", ".join(types))


def score_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, id_col: str = "doc_id",
                   text_col: str = "text", label: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``id_col, score`` for every row: the probability that ``labels`` would call the text toxic.

    The model is fitted on about ``sample_rows`` labelled rows that meet ``usable``, a condition on the
    id; a fifth of them calibrates it.  Null and empty texts have features of 0 and are scored like
    any other.  Without labels of both kinds every score is their mean, or 0.
    """
    sample = materialize(labelled_sample(docs, labels, label, usable, id_col, text_col, sample_rows), "toxic_sample")
    lexicon = learn_lexicon(sample)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = materialize(_with_features(sample, lexicon), "toxic_features")
    kinds = sample.agg(F.count_distinct("label"), F.coalesce(F.avg("label"), F.lit(0.0))).first()
    if kinds[0] < 2:
        return texts.select(F.col("id").alias(id_col), F.lit(kinds[1]).alias("score"))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    calibrates = F.pmod(F.xxhash64("id", F.lit("calibration")), F.lit(5)) == 0
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=11, labelCol="label", featuresCol="features",
                          minInstancesPerNode=3).fit(assembler.transform(sample.where(~calibrates)))

    def raw(frame: DataFrame) -> DataFrame:
        scored = trees.transform(assembler.transform(frame))
        return scored.withColumn("raw", vector_to_array("probability")[1])

    isotonic = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="fitted").fit(
        raw(sample.where(calibrates)).select("raw", "label"))
    result = isotonic.transform(raw(_with_features(texts, lexicon)).select("id", "raw"))
    # A sliver of the trees' own output orders texts that share a step of the isotonic curve.
    score = 0.999 * F.least(F.greatest("fitted", F.lit(0.0)), F.lit(1.0)) + 0.001 * F.col("raw")
    return result.select(F.col("id").alias(id_col), score.alias("score"))


