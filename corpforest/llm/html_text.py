"""The main text of web pages, as the maximum-scoring run of their words and tags.

A page is a sequence of words and tags.  Words score by the section they stand in, tags cost by their
name; both weights are log-odds counted on labelled pages, those that mark their main text with
``<article>`` or ``<main>``.  Where such a page marks its text, all of it counts, and the weights decide
on what lies around it.  On all other pages every word counts but those of blocks that are mostly links.  One linear scan finds the contiguous run with the greatest sum.  From that
run, sections that are never main text (scripts, forms, adverts, comments, ...) are left out.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpforest.llm.labelled import hash_sample

LABELLED_PAGES = 2_000
#: Most sections and tag names that get weights of their own.
MOST_WEIGHTS = 5_000

#: Elements that mark main text where a page uses them.
CONTENT = frozenset({"article", "main"})
#: Elements whose content is no markup, up to their end tag.
RAW = ("script", "style", "noscript", "template", "iframe", "textarea", "svg", "select", "object", "canvas",
       "annotation", "annotation-xml")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others begin a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var wbr "
                   "math menclose mfenced mfrac mi mn mo mover mpadded mroot mrow ms mspace msqrt mstyle msub msubsup msup "
                   "mtext munder munderover semantics".split())
#: Elements that never hold main text.
ASIDE = frozenset({"nav", "footer", "aside", "form", "head", "menu", "button", "dialog", *RAW})
#: Elements that never enclose the main text either, however many words they hold.
ASIDE_ALWAYS = frozenset({"nav", "footer", "head", "menu", "button"})
#: Class names, ids and roles that tell the same of any element.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer login menu modal nav navbar navigation newsletter notice notices popup promo promoted related "
    "replies respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split())
#: Words that may stand beside those in one name: ``related-posts`` is an aside, ``has-sidebar`` is not.
ASIDE_FILLERS = frozenset("area bar block bottom box btn button buttons container form icons inline inner items left links "
                          "list menu post posts right section site slot text thread top unit wrapper".split())
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

_markup = re.compile(
    r"<!--(?P<comment>.*?)(?:-->|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?>\"[^\"]*\"|'[^']*'|[^'\">]|['\"])*?)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.S)
_raw_end = {name: re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I) for name in RAW}
_names = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass
class Section:
    """An open element: its name for weights, and whether it can hold main text."""

    tag: str
    key: str
    content: bool
    aside: bool
    link: bool = False
    outer: Section | None = None
    words: int = 0


@dataclass
class Token:
    """A tag (``words`` is 0) or a run of text."""

    key: str
    words: int
    text: str
    content: bool
    aside: bool
    breaks: bool
    link: bool = False


def _names_aside(name: str) -> bool:
    parts = set(re.findall(r"[a-z]+", name))
    return bool(parts & ASIDE_NAMES) and parts <= ASIDE_NAMES | ASIDE_FILLERS


def _open(tag: str, rest: str, outer: Section) -> Section:
    values = [(m[1].lower(), (m[2] or m[3] or m[4] or "").lower()) for m in _names.finditer(rest)]
    named = {w for _, value in values for w in re.findall(r"[a-z]+", value)}
    # The id of a heading or paragraph is a link target made of its text, and a heading's class tells its looks.
    telling = [v for kind, v in values if tag not in HEADINGS and (kind != "id" or tag != "p")]
    # A page header is no main text; the header of an article is.
    aside = tag in ASIDE or (tag == "header" and not outer.content) or (
        tag != "body" and any(_names_aside(name) for value in telling for name in value.split()))
    plain = tag in INLINE or tag in ("p", "li", "ul", "ol", "h1", "h2", "h3", "h4", "h5", "h6", "tr", "td", "th")
    key = outer.key if plain and not named else ".".join([tag, *sorted(named)[:3]])
    return Section(tag, key, outer.content or tag in CONTENT, aside, (outer.link or tag == "a") and tag not in HEADINGS, outer)


def _settle_asides(sections: list[Section]) -> None:
    """Make everything in an aside one too, unless that encloses the main text.

    That is the longest ``<article>`` and ``<main>``.  On a page without any that has hardly a word
    outside asides, it is what holds most words.
    """
    plain, dropped, around = 0, set(), set()
    for s in sections:
        if s.aside or id(s.outer) in dropped:
            dropped.add(id(s))
        else:
            plain += s.words
    for s in reversed(sections[1:]):
        if s.tag not in ASIDE_ALWAYS:
            s.outer.words += s.words
    for tag in CONTENT:
        marked = [s for s in sections if s.tag == tag and s.words and not (tag == "article" and s.aside)]
        s = max(marked, key=lambda s: s.words, default=None)
        while s:
            around.add(id(s))
            s = s.outer
    if not around and 5 * plain < sections[0].words:
        around = {id(s) for s in sections if 2 * s.words > sections[0].words and s.tag not in ASIDE_ALWAYS}
    for s in sections[1:]:
        s.aside = s.outer.aside or (s.aside and id(s) not in around)


def tokenize(page: str) -> list[Token]:
    """Words and tags of a page in order.  Unclosed elements end with the element around them."""
    sections, out, at = [Section("", "page", False, False)], [], 0
    opened, places = sections[:], []

    def text(raw: str) -> None:
        if raw:
            s, decoded = sections[-1], html.unescape(raw)
            out.append(Token(s.key, len(decoded.split()), decoded, s.content, False, False, s.link))
            places.append(s)
            s.words += out[-1].words

    def mark(name: str, content: bool) -> None:
        out.append(Token(f"<{name}>", 0, " " if name == "br" else "", content, False, name.strip("/") not in INLINE))
        places.append(sections[-1])

    while match := _markup.search(page, at):
        text(page[at:match.start()])
        at, name = match.end(), (match["name"] or "").lower()
        if not name:
            continue
        if match["close"]:
            depth = next((i for i in range(len(sections) - 1, 0, -1) if sections[i].tag == name), 0)
            if depth:
                del sections[depth:]
            mark("/" + name, sections[-1].content)
        elif name in _raw_end:
            end = _raw_end[name].search(page, at)
            at = end.end() if end else len(page)
        else:
            outside = sections[-1].content
            if (name, sections[-1].tag) in (("p", "p"), ("body", "head")):
                sections.pop()
            if name not in VOID:
                sections.append(_open(name, match["rest"], sections[-1]))
                opened.append(sections[-1])
            mark(name, outside)
    text(page[at:])
    _settle_asides(opened)
    for token, section in zip(out, places):
        token.aside = section.aside
    return out


@dataclass
class Weights:
    """Scores of words by section and of tags by name; what was never counted goes by its kind."""

    known: dict[str, float]

    def score(self, token: Token) -> float:
        if token.content:
            return 0.0 if token.aside else float(token.words)  # asides are left out later; the text goes on behind them
        if token.words:
            weight = self.known.get(token.key, 1.0)
            return token.words * (-abs(weight) if token.aside else weight)
        return min(self.known.get(token.key, -0.5), -0.01) if token.key[0] == "<" else 0.0


def unmarked_scores(tokens: list[Token]) -> list[float]:
    """Scores for a page that does not mark its main text: words count unless most of their block is links."""
    scores, begin = [0.0] * len(tokens), 0
    for end in range(1, len(tokens) + 1):
        if end == len(tokens) or tokens[end].breaks:
            own = [i for i in range(begin, end) if tokens[i].words and not tokens[i].aside]
            if 2 * sum(tokens[i].words for i in own if tokens[i].link) <= sum(tokens[i].words for i in own):
                for i in own:
                    scores[i] = float(tokens[i].words)
            begin = end
    return scores


def best_run(scores: list[float]) -> tuple[int, int]:
    """Begin and end of the contiguous run with the greatest positive sum; the first of equals."""
    best, run, begin, found = 0.0, 0.0, 0, (0, 0)
    for i, score in enumerate(scores):
        if run <= 0:
            run, begin = 0.0, i
        run += score
        if run > best:
            best, found = run, (begin, i + 1)
    return found


def main_text(page: str | None, weights: Weights) -> str:
    """Blocks of the best run, one a line, with white space inside a block turned into one space."""
    tokens = tokenize(page or "")
    marked = any(t.words and t.content and not t.aside for t in tokens)
    begin, end = best_run([weights.score(t) for t in tokens] if marked else unmarked_scores(tokens))
    blocks, block = [], []
    for token in tokens[begin:end]:
        if token.breaks:
            blocks.append(block)
            block = []
        elif not token.aside:
            block.append(token.text)
    lines = (" ".join("".join(b).split()) for b in [*blocks, block])
    return "\n".join(line for line in lines if line)


def learn_weights(pages: DataFrame, sample: int = LABELLED_PAGES) -> Weights:
    """Log-odds of words by section and of tags by name to lie in main text, on at most ``sample`` labelled pages."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, total = Counter(), Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                for token in tokenize(page):
                    n = token.words or token.key[0] == "<"
                    total[token.key] += n
                    inside[token.key] += n * (token.content and not token.aside)
        yield pa.record_batch([pa.array(list(total), pa.string()), pa.array([int(inside[k]) for k in total], pa.int64()),
                               pa.array([int(n) for n in total.values()], pa.int64())], ["key", "inside", "total"])

    some = hash_sample(pages, 4 * sample)  # at least a quarter of all pages are thought to mark their text
    labelled = some.where(F.col("html").rlike("(?i)<(article|main)[\\s>]")).select("html").limit(sample)
    rows = (labelled.mapInArrow(count, "key string, inside bigint, total bigint").groupBy("key")
            .agg(F.sum("inside").alias("inside"), F.sum("total").alias("total"))
            .orderBy(F.desc("total"), "key").limit(MOST_WEIGHTS).collect())
    return Weights({r.key: math.log((r.inside + 0.5) / (r.total - r.inside + 0.5)) for r in rows})


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with a column ``text`` in place of ``html_col``: the main text, empty if there is none.

    Null and empty pages give an empty text, repeated ones the same text each, and very long ones their whole
    text.  Other columns are kept, but for one named ``text``.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text")]
    shared = pages.sparkSession.sparkContext.broadcast(learn_weights(pages.select(
        F.col(html_col).alias("html"), F.struct(*kept).alias("page"))))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), shared.value) for page in batch.column(html_col)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())],
                                             [*kept, "text"])

    types = [f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in kept]
    return pages.select(*kept, html_col).mapInArrow(extract, ", ".join([*types, "text string"]))
