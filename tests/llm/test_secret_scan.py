"""Secret scans; all passwords, tokens and keys are made up for the tests."""

import random
import string

from corpforest.llm.secret_scan import AROUND, Novelty, find_secrets, novel_spans

LETTERS = string.ascii_letters + string.digits


def made_up(seed, size, letters=LETTERS):
    rng = random.Random(seed)
    return "".join(rng.choice(letters) for _ in range(size))


def test_patterns_and_novel_strings(spark):
    key, digits = "AKIA" + made_up(1, 16, string.ascii_uppercase), made_up(2, 30, "0123456789abcdef")
    bearer = made_up(3, 40)
    texts = {
        1: 'é Password = "hunter2hunter2", passwd:abc, API_KEY:\'abc-def\' \U0001f600' + key,
        2: f"{key} {digits} token={digits}",
        3: f"\U0001f600 Authorization: Bearer {bearer}.",
        4: f"a long name without a sensitive word {bearer}",
        5: "the credential file is /usr/local/lib/python3/packages/2024-01-15/connection2",
        6: "AKIA" + "SHORT", 7: digits[:23], 8: None, 9: "", 10: "ſecret=abcdefgh Key",
    }
    rows = [*texts.items(), (2, texts[2]), (None, "secret: 123456")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, secrets string")
    got = [(r.doc_id, [tuple(s) for s in r.secrets]) for r in find_secrets(docs).collect()]
    found = dict(got)
    assert [(k, texts[1][a:b]) for k, a, b in found[1]] == [
        ("assign", 'Password = "hunter2hunter2'), ("assign", "API_KEY:'abc-def"), ("access", key)]
    assert [(k, texts[2][a:b]) for k, a, b in found[2]] == [
        ("access", key), ("hex", digits), ("assign", "token=" + digits), ("hex", digits)]
    assert [(k, texts[3][a:b]) for k, a, b in found[3]] == [("novel", bearer)]
    assert all(found[i] == [] for i in range(4, 11)) and found[None] == [("assign", 0, 14)]
    assert len(got) == len(rows) and not find_secrets(docs.limit(0)).collect()


def test_text_around_a_candidate_explains_it():
    novelty, key = Novelty(["credential", "function"]), made_up(5, 40)
    once = f"the credential {key} is new"
    assert [(a, b) for a, _, b in novel_spans(once, [], novelty)] == [(15, 55)]
    repeated = f"sample {key} and the credential {key} again"
    assert novel_spans(repeated, [], novelty) == []
    far = f"sample {key}" + " and so on" * AROUND + f" the credential {key} again"
    assert len(novel_spans(far, [], novelty)) == 1
