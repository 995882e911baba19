"""Text corpus operators against brute force, round trips and odd rows.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpforest.llm import html_text
from corpforest.llm.benchmark_overlap import covered_words, find_benchmark_passages
from corpforest.llm.best_fit_packing import best_fit_decreasing, pack_matrices
from corpforest.llm.jaccard_join import SizeBands, _families, keep_one_of_each_group, signatures, similar_groups
from corpforest.llm.labelled import fold
from corpforest.llm.line_quality import score_line_quality
from corpforest.llm.ordered_packing import pack_in_order, unpadded_lengths
from corpforest.llm.quality_rules import RULES, judge_documents
from corpforest.llm.repeated_passages import cut_repeated_passages, find_repeated_passages
from corpforest.llm.token_counts import count_tokens
from corpforest.llm.toxicity import score_toxicity
from corpforest.llm.words import mix

SCHEMA = "doc_id long, text string, size string, row string, key string"
SPACES = r"[^\x20\x09-\x0D]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgéilmnorstuß") for _ in range(rng.randint(2, 8))) for _ in range(words))


def texts():
    """Near and exact copies, shared passages, odd characters, empty and very long texts."""
    base, passage = prose(1, 300), prose(2, 80)
    words = base.split()
    near = [" ".join([*words[:k], "edit", *words[k + 1:]]) for k in range(20, 280, 40)]
    return [base, base, re.sub("[a-z]", lambda m: m[0].upper(), base), *near, None, "", " \n\t ", "one", "ONE", "two words", "ab " * 400,
            prose(3, 120) + " " + passage + " " + prose(4, 90), passage + " " + prose(5, 60), prose(6, 20_000),
            "a b  c <|endoftext|> d՘ \U0001f600! 12'll", "line\nline\n\n#\n" * 30, prose(7, 49)]


@pytest.fixture(scope="module")
def rows():
    listed = list(enumerate(texts()))
    return [*listed, listed[0], (None, prose(8, 60))]  # a repeated row and a null id


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "s", "r", "k") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def as_bag(values):
    return Counter(map(str, values))


@pytest.fixture(scope="module")
def tokens():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


def test_token_counts_equal_the_library(docs, empty, rows, tokens):
    got = [tuple(r) for r in count_tokens(docs).collect()]
    assert as_bag(got) == as_bag((i, len((t or "").encode()), len(tokens(t))) for i, t in rows)
    assert not count_tokens(empty).collect()


def test_ordered_packing_loses_no_id(docs, empty, rows, tokens):
    pieces = pack_in_order(docs.where("doc_id > 0")).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in rows:
        if i:
            own = sorted(by_doc[i], key=lambda p: p.start)
            assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == [*tokens(text), 0]
            assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert sum(p.length for p in own) <= 1024
    assert not pack_in_order(empty).collect()
    assert unpadded_lengths(700) == [512, 128, 32, 16, 8, 4]


def test_matrices_hold_every_document(docs, empty, rows, tokens):
    got = defaultdict(dict)
    for m in pack_matrices(docs.where("doc_id > 0"), width=256).collect():
        ids, positions = np.frombuffer(m.input_ids, "<u2"), np.frombuffer(m.position_ids, "<u2")
        assert len(ids) == 256
        for doc, start, a, b in zip(m.doc_ids, m.doc_starts, m.cu_seqlens, m.cu_seqlens[1:]):
            got[doc][start] = ids[a:b].tolist()
            assert positions[a:b].tolist() == list(range(b - a))
    for i, text in rows:
        if i:
            assert [x for start in sorted(got[i]) for x in got[i][start]] == [*tokens(text), 0]
    assert not pack_matrices(empty).collect()
    assert sorted(map(sorted, best_fit_decreasing(np.array([6, 5, 4, 3, 2]), 10))) == [[0, 2], [1, 3, 4]]


def base_measures(text):
    words = re.findall(SPACES, text or "")
    windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
    inside = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(SPACES, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(inside), len(words) < 50 or 100 * len(inside) > 50 * len(words))


def passes(text):
    """All quality rules in plain Python."""
    words, characters, symbols, repeated, _, failed = base_measures(text)
    lines = [x for x in (text or "").split("\n") if re.search(SPACES, x)]
    capitals, letters = len(re.findall("[A-Z]", text or "")), len(re.findall("[A-Za-z]", text or ""))
    return not (failed or 3 * symbols > words or 10 * capitals > 3 * letters or 3 * repeated > len(lines)
                or not 2 * words <= characters <= 20 * words)


def test_quality_measures_and_order_of_rules(docs, empty, rows):
    judged = judge_documents(docs)
    got = judged.collect()
    assert as_bag(tuple(r)[5:11] for r in got) == as_bag(base_measures(t) for _, t in rows)
    assert as_bag((r.doc_id, r.kept) for r in got) == as_bag((i, passes(t)) for i, t in rows)
    assert as_bag(r.doc_id for r in judge_documents(docs, measures=False).where("kept").collect()) == as_bag(
        i for i, t in rows if passes(t))
    clashing = judge_documents(docs.withColumn("kept", F.lit("x")).withColumn("n_words", F.lit("y"))).collect()
    assert as_bag((r.n_words, r.kept) for r in clashing) == as_bag((r.n_words, r.kept) for r in got)
    backwards = judge_documents(docs, rules=dict(reversed(RULES.items()))).collect()
    assert as_bag((r.doc_id, r.kept) for r in got) == as_bag((r.doc_id, r.kept) for r in backwards)
    assert {r.doc_id: r.kept for r in got}[0]
    assert not judge_documents(empty).collect()


def benchmark_brute(rows, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        for k in range(max(len(own) - 10, 0) + 1 if own else 0):
            windows[tuple(own[k:k + 10])].add(item)
    for i, text in rows:
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if tuple(own[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[tuple(own[k:k + size])]
        yield i, len(own), len(hit), hashlib.sha256(",".join(sorted(map(str, found - {None}))).encode()).hexdigest()


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_benchmark_passages_equal_brute_force(spark, docs, empty, rows, block_bytes):
    words = prose(2, 80).split()
    items = [(1, " ".join(words[:30])), (10, "-".join(words[20:45]).title()), (2, "one"), (3, None), (4, "?!"),
             (None, " ".join(words[60:])), (5, prose(9, 40)), (1, " ".join(words[:30]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_passages(docs, benchmark, block_bytes=block_bytes)
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    got = found.select("doc_id", "n_words", covered_words("spans"), F.sha2(names, 256)).collect()
    assert as_bag(map(tuple, got)) == as_bag(benchmark_brute(rows, items))
    assert not find_benchmark_passages(empty, benchmark).collect()


def test_similar_groups_equal_brute_force(docs, empty, rows):
    def shingles(text):
        words = re.findall(SPACES, lower(text))
        return {tuple(words[k:k + 4]) for k in range(max(len(words) - 3, 1))} if words else set()

    sets = [(i, shingles(t)) for i, t in rows]
    least = [i for i, _ in sets]
    linked = [(a, b) for a, (_, x) in enumerate(sets) for b, (_, y) in enumerate(sets)
              if a != b and x and 100 * len(x & y) >= 85 * len(x | y)]
    for _ in sets:
        for a, b in linked:
            least[a] = min(least[a], least[b])
    got = similar_groups(docs, n=4, percent=85).collect()
    assert as_bag(map(tuple, got)) == as_bag((i, len(s), c) for (i, s), c in zip(sets, least))
    kept = keep_one_of_each_group(docs, n=4, percent=85)
    assert kept.columns == docs.columns
    assert as_bag(r.doc_id for r in kept.collect()) == as_bag({i for (i, _), c in zip(sets, least) if c == i})
    assert not similar_groups(empty).collect() and not keep_one_of_each_group(empty).collect()


def test_similar_sets_share_enough_signatures():
    rng, bands = np.random.default_rng(5), SizeBands(85)
    for small in (7, 8, 12, 20, 40, 60):
        band = bands.band(small + 1)
        k = bands.differences(band)
        for filled in range(1, 12):  # sets whose features lie in few of the partitions
            pool = rng.integers(1, 2**63, 4000).astype(np.uint64)
            for parts in range(k + 2, k + 12):
                pick = pool[mix(pool + np.uint64(band)) % np.uint64(parts) < filled][:small]
                for extra in pool[-20:]:
                    pair = [signatures(np.unique(s), band, k) for s in (pick, np.append(pick, extra))]
                    shared = len(np.intersect1d(pair[0][0], pair[1][0]))
                    assert len(pick) < small or shared >= max(least for _, least in pair)


def test_finished_peer_still_connects_a_family(spark):
    node = {r.key: r.node for r in spark.range(1, 4).select(F.col("id").alias("key"), F.xxhash64("id", F.lit(1)).alias("node"))
            .collect()}
    first, done, live = sorted(node, key=node.get)
    rows = [(first, 9, [(1, [77], [], 0)]), (done, 9, [(1, [77], [], 5)]), (live, 9, [(1, [], [done], 0)])]
    signed = spark.createDataFrame(rows, "set_key long, size long, nodes array<struct<band:int,signatures:array<bigint>,"
                                         "peers:array<bigint>,missing:int>>")
    families = {r.set_key: r.family for r in _families(signed).collect()}
    assert families[first] == families[live]


def test_repeated_passages_are_found_and_cut(docs, empty, rows):
    found = defaultdict(set)
    for r in find_repeated_passages(docs).collect():
        found[r.doc_id].update(range(r.start, r.end))
    text = dict(rows)
    for i, begin, end in ((0, 0, 300), (2, 0, 300), *((j, a, a + 80) for j, t in text.items() if t and prose(2, 80) in t
                                                   for a in [t.split().index(prose(2, 80).split()[0])])):
        assert found[i] == set(range(begin, end))
    alone = [i for i, t in rows if t in (prose(6, 20_000), prose(7, 49), "one", None, "")]
    assert not any(found[i] for i in alone)
    cut = {r.doc_id: r.text for r in cut_repeated_passages(docs).collect()}
    assert sum(prose(2, 80) in (t or "") for t in cut.values()) == 1
    assert all(cut[i] == text[i] for i in alone)
    assert not find_repeated_passages(empty).collect() and not cut_repeated_passages(empty).collect()


def repeated_words(texts):
    """Brute force over all windows of 50 words."""
    places = defaultdict(list)
    for i, text in texts.items():
        words = lower(text).split()
        for k in range(len(words) - 49):
            places[tuple(words[k:k + 50])].append((i, k))
    found = defaultdict(set)
    for own in places.values():
        for i, k in own if len(own) > 1 else ():
            found[i].update(range(k, k + 50))
    return found


def test_passages_around_a_common_one_equal_brute_force(spark):
    common, texts = prose(20, 45), {}
    for pair in range(30):
        for side in range(2):
            seed = 1000 + 2 * pair + side
            texts[seed] = " ".join([prose(seed, 20), prose(100 + pair, 10), common, prose(5000 + seed, 30)])
    texts |= {i: " ".join([prose(i, 20), common, prose(5000 + i, 30)]) for i in range(2000, 2300)}
    texts |= {1: "ab " * 45 + prose(21, 20), 2: prose(22, 9) + " ab" * 70 + " " + prose(21, 20), 3: "x y z " * 40}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    found = defaultdict(set)
    for r in find_repeated_passages(docs).collect():
        assert not found[r.doc_id] & set(range(r.start, r.end))
        found[r.doc_id].update(range(r.start, r.end))
    assert found == repeated_words(texts)


def test_cut_passages_keep_every_word_somewhere(spark):
    texts = {}
    for k in range(0, 60, 3):
        passage = prose(300 + k, 90).split()
        part = passage[30:60] if k % 2 else passage[20:75]  # the second is itself a repeated passage
        texts |= {k + j: " ".join([prose(400 + k + j, 20), *own, prose(500 + k + j, 20)])
                  for j, own in enumerate((passage, passage, part))}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    cut = {r.doc_id: r.text.split() for r in cut_repeated_passages(docs).collect()}
    for k in range(0, 60, 3):
        left = Counter(w for j in range(3) for w in cut[k + j])
        passage = prose(300 + k, 90).split()
        assert set(passage) <= set(left)
        assert all(set(prose(s + k + j, 20).split()) <= set(cut[k + j]) for j in range(3) for s in (400, 500))


@pytest.fixture(scope="module")
def labelled(spark):
    """Good prose, shouted and decorated junk, and insults made of two invented words."""
    rows = []
    for i in range(400):
        junk, rude = i % 4 == 0, i % 5 == 0
        words = prose(100 + i, 60).split()
        if junk:
            words = [w.upper() + "!!" if i % 8 else w + "$$$" for w in words]
        if rude:
            words[5:5] = ["you", "grobnik", "and", "blaftard"]
        rows.append((i, " ".join(words), int(not junk), int(rude)))
    return spark.createDataFrame([*rows, (400, None, None, None), (401, "", 1, 0)],
                                 "doc_id long, text string, quality int, toxic int")


@pytest.mark.parametrize("score, label", [(score_line_quality, "quality"), (score_toxicity, "toxic")])
def test_classifiers_on_held_out_rows(labelled, score, label):
    held_out = fold("doc_id", 4) == 2
    result = score(labelled.drop("quality", "toxic"), labelled.select("doc_id", label), ~held_out)
    rows = result.select("doc_id", "score").join(labelled, "doc_id").withColumn("held_out", held_out).collect()
    assert len(rows) == 402 and all(0 <= r.score <= 1 for r in rows)
    tested = [r for r in rows if r.held_out and r[label] is not None and r.text]
    assert sum((r.score >= 0.5) == r[label] for r in tested) >= 0.95 * len(tested)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    assert not score(labelled.limit(0), labelled, ~held_out).collect()


PAGE = ("<html><head><title>T</title><style>p{{}}</style><script>var a='<p>no</p>';</script></head><body>"
        "<nav><ul><li><a href='/'>Home</a></li></ul></nav><div class=\"ad\">Buy ten of these now, they are cheap</div>"
        "<article><h1>Head &amp; tail</h1><p><b>First  part<br>goes on</b>.<p>Second.</p>{extra}</article>"
        "<footer>&copy; somebody, all rights reserved, and more words</footer></body></html>")


def test_main_text(spark, empty):
    extra = "<div class='comments'><p>Nice one, really good!</p></div><form>Your name</form><p>Last &lt;b&gt;</p>"
    pages = spark.createDataFrame([(1, PAGE.format(extra="")), (2, PAGE.format(extra=extra)), (3, None), (4, ""),
                                   (5, "<p>cut off <b"), (6, "<" * 5000)], "page_id long, html string")
    got = {r.page_id: r.text for r in html_text.extract_main_text(pages).collect()}
    first = "Head & tail\nFirst part goes on.\nSecond."
    assert got[1] == first and got[2] == first + "\nLast <b>"
    assert got[3] == got[4] == "" and got[5] == "cut off"
    assert not html_text.extract_main_text(pages.limit(0)).collect()


STORY = ["A plain headline", "The first part of the story has some words.", "The second part ends it."]


def test_main_text_without_article_or_main(spark):
    advert = "<div class='ad'>" + "Buy ten of these now, they are very cheap. " * 5 + "</div>"
    parts = "<h1>{}</h1>\n<p>{}</p>\n".format(*STORY) + advert + "\n<p>{}</p>\n".format(STORY[2])
    nav = "<div><a href='/'>Home</a> <a href='/b'>All the other pages</a></div>\n"
    marked = "<body>\n<div class='wrap'>Menu of the day</div>\n<div>Top</div>\n<article><p>Text of it.</p></article>\n</body>"
    bodies = [f"<body>\n{nav}{parts}{nav}</body>", f"<body>\n<div>\n{parts}</div>\n</body>",
              f"<body>\n<div class='wrap'>\n{parts}</div>\n</body>"]
    pages = spark.createDataFrame([*enumerate(bodies), *((i, marked) for i in range(10, 40))], "page_id long, html string")
    got = {r.page_id: r.text for r in html_text.extract_main_text(pages).collect()}
    assert [got[i] for i in range(3)] == ["\n".join(STORY)] * 3 and got[10] == "Text of it."


@pytest.mark.parametrize("around", [
    "<div class='page has-sidebar'><article>{}</article></div>", "<main class='with-sidebar'>{}</main>",
    "<form id='aspnetForm'><article>{}</article></form>", "<div class='sidebar'><article>{}</article></div>",
    "<form>{}</form>", "<div class='widget'>{}</div>"])
def test_names_around_main_text_do_not_drop_it(around):
    inner = "<h2 id='related-work'>{}</h2><p id='search'>{}</p><div class='related-posts'>More</div><p>{}</p>".format(*STORY)
    page = "<body><nav>Home</nav>" + around.format(inner) + "<div class='comments'><article>Nice</article></div></body>"
    if "<article>{}" not in around and "<main" not in around:
        page = page.replace("<article>Nice</article>", "Nice")
    assert html_text.main_text(page, html_text.Weights({})) == "\n".join(STORY)


BOXED = "<html><body><div class='box'>Buy this standing text of the site now</div><article><p>Some text.</p></article></body></html>"
BOOKS = "".join(f"<li><a href='/{k}'>The book number {k}</a></li>" for k in range(3))


@pytest.mark.parametrize("page, text", [
    ("<article><p>Short start.</p><div class='box'><p>A longer second part of the story stands here.</p></div></article>",
     "Short start.\nA longer second part of the story stands here."),
    ("<main><div class='box'>All of the text stands in a box.</div></main>", "All of the text stands in a box."),
    (f"<article><h1 class='related'>Three books</h1><ul>{BOOKS}</ul><p>The end.</p></article>",
     "Three books\nThe book number 0\nThe book number 1\nThe book number 2\nThe end."),
    ("<article><p>Let <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></math> hold.</p></article>", "Let x=1 hold."),
])
def test_marked_text_is_whole_whatever_other_pages_say(spark, page, text):
    links = "<body><ul><li><a href='/'>Home of the site</a></li></ul><article><p>Some text.</p></article></body>"
    pages = spark.createDataFrame([(0, page), *((i, BOXED if i % 2 else links) for i in range(1, 60))], "text long, html string")
    got = html_text.extract_main_text(pages.withColumn("page_id", F.col("text"))).collect()
    assert {r.page_id: r.text for r in got} == {0: text} | dict.fromkeys(range(1, 60), "Some text.")


def test_best_run_equals_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        scores = [rng.randint(-5, 5) for _ in range(rng.randint(0, 12))]
        a, b = html_text.best_run(scores)
        assert sum(scores[a:b]) == max([0, *(sum(scores[i:j]) for i in range(len(scores)) for j in range(i, len(scores) + 1))])
