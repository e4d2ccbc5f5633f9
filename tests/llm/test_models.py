import random
import re
from collections import Counter
from itertools import product

import numpy as np
from rows import by_id, documents, prose

from siteledger.llm.common import is_held_out
from siteledger.llm.language_id import predict_languages, train_profiles
from siteledger.llm.line_labels import TRAITS, LineField, base_counts, fit_field, judge_documents, train_line_field
from siteledger.llm.line_labels import some_lines
from siteledger.llm.quality_neighbours import score_quality, style_terms, train_quality
from siteledger.llm.url_filter import BLOCKED_NAMES, WANTED_NAMES, example_urls, filter_urls, train_url_model

ODD = [None, "", " \n ", "123 !!", "a", "x " * 50_000]


def test_urls_follow_rules_then_the_model(spark):
    urls = {
        1: ("http://A.Example.ORG/en/12?x", "a.example.org", "/en/12", "example.org/en/1", "block"),
        2: ("https://example.org/es/1", "example.org", "/es/1", "example.org/es/", "block"),
        3: ("https://notexample.org/es/1#y", "notexample.org", "/es/1", "org/", "allow"),
        4: ("http://x.com/de/", "x.com", "/de/", "com/de/", "block"),
        5: ("http://m.casino-win.example.net/en/5", "m.casino-win.example.net", "/en/5", None, "block"),
        6: ("http://city-library.example.net/en/5", "city-library.example.net", "/en/5", None, "allow"),
        7: ("http://x.org?q=/es/://", "x.org", "", None, "allow"),
        8: (None, "", "", None, "allow"),
        9: ("no scheme/org/", "", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in urls.items()] + [(1, urls[1][0], "x")], "page_id bigint, url string, host string")
    model = train_url_model(example_urls(spark))
    result = filter_urls(pages, model)
    got = by_id(result, "page_id")
    assert {i: tuple(got[i])[1:5] for i in urls} == {i: u[1:] for i, u in urls.items()}
    assert result.count() == 10 and filter_urls(pages.limit(0), model).count() == 0
    plan = result._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_unwanted_names_outside_the_training_table_are_blocked(spark):
    unseen = {"casino-win": "block", "cheap-pills": "block", "free-bets": "block", "spam-farm": "block", "adult-x": "block", "ads-track": "block", "river-maps": "allow", "old-town-tales": "allow"}
    assert not set(unseen) & {*BLOCKED_NAMES, *WANTED_NAMES}
    pages = spark.createDataFrame([(i, f"http://www.{n}.example.net/en/{i}") for i, n in enumerate(unseen)], "page_id bigint, url string")
    got = by_id(filter_urls(pages, train_url_model(example_urls(spark))), "page_id")
    assert [got[i].verdict for i in range(len(unseen))] == list(unseen.values())


def test_models_read_all_parts_of_a_text():
    junk = "A" * 100 + "!?" * 300
    assert style_terms("word " + "ab1" * 100 + junk) != style_terms("word " + "ab1" * 100)
    assert sum(style_terms("日本語" * 500).values()) >= 1
    lines = [f"{'word ' * (i % 30 + 1)}{i}" for i in range(1000)]
    starts = {some_lines("\n".join(lines[k:]), 5).tobytes() for k in range(20)}
    assert len(starts) > 10 and len(some_lines("one line", 5)) == 1 and len(some_lines(None, 5)) == 0


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    kinds = {"aa": "ba ke li mo nu", "bb": "sch ung der ein heit", "cc": "ção ões que ar inho"}
    rows = [(i, prose(rng, 40, kinds[k]), k) for i in range(300) for k in [rng.choice(list(kinds))]]
    docs = documents(spark, rows + [(1000 + i, t, None) for i, t in enumerate(ODD)] + [rows[0]])
    got = by_id(predict_languages(docs, train_profiles(docs)))
    held = [r.doc_id for r in docs.where(is_held_out(docs.doc_id) & docs.lang.isNotNull()).collect()]
    assert len(held) > 40 and all(got[i].lang_pred == rows[i][2] for i in held)
    assert [got[1000 + i].lang_pred for i in range(4)] == ["und"] * 4 and all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in predict_languages(docs, train_profiles(docs.limit(0))).collect()} == {"und"}


def poor_and_good(rng, n=300):
    """Invented prose, and junk of three kinds: shouting, symbols and repeated words."""
    for i in range(n):
        text = "\n".join(prose(rng, 30) for _ in range(3))
        good = rng.random() < 0.6
        if not good:
            text = rng.choice([text.upper().replace(" ", "!! "), text.replace(" ", "### "), "\n".join(" ".join([w] * 30) for w in text.split()[:3])])
        yield i, text, int(good)


def test_quality_of_held_out_texts(spark):
    rows = list(poor_and_good(random.Random(2)))
    docs = documents(spark, [r[:2] for r in rows] + [(1000 + i, t) for i, t in enumerate(ODD)] + [rows[0][:2]])
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (5000, 0), (1, None)], "doc_id bigint, quality int")
    scored = score_quality(docs, train_quality(docs, labels))
    got = by_id(scored)
    held = [r.doc_id for r in docs.where(is_held_out(docs.doc_id) & (docs.doc_id < 1000)).collect()]
    assert np.mean([got[i].predicted == rows[i][2] for i in held]) > 0.97
    assert scored.count() == len(rows) + len(ODD) + 1 and all(0 <= r.score <= 1 for r in got.values())
    assert {r.score for r in score_quality(docs, train_quality(docs, labels.limit(0))).collect()} == {1.0}
    kept = by_id(judge_documents(docs, train_line_field(docs, labels)))
    assert np.mean([kept[i].kept == bool(rows[i][2]) for i in held]) > 0.95
    assert not any(kept[1000 + i].kept for i in range(len(ODD)))
    assert judge_documents(docs.limit(0), train_line_field(docs, labels.limit(0))).count() == 0


def test_base_counts_equal_a_plain_count():
    rng = random.Random(5)
    for _ in range(300):
        text = "".join(rng.choices(["a ", "b ", "a b a b c ", "\n", "\t", "é#", " ", "\x1c", "| ", "a b\n"], k=rng.randint(0, 60)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = text.split("\n")
        again = sum(line in lines[:i] and bool(re.search(r"[^\x20\x09-\x0D]", line)) for i, line in enumerate(lines))
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        assert base_counts(text) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered))


def test_viterbi_finds_the_best_labelling():
    rng = np.random.default_rng(1)
    for _ in range(50):
        field = LineField(rng.normal(size=len(TRAITS)), rng.normal(size=(2, 2)))
        traits = rng.normal(size=(6, len(TRAITS)))
        score = lambda y: sum(traits[i] @ field.weights * y[i] for i in range(6)) + sum(field.steps[a, b] for a, b in zip(y, y[1:]))
        assert tuple(field.decode(traits)) == max(product((0, 1), repeat=6), key=score)


def test_fitted_field_learns_that_neighbours_agree():
    rng = np.random.default_rng(2)
    texts = []
    for _ in range(80):
        y = np.repeat(rng.integers(0, 2, 4), 5)
        x = np.zeros((20, len(TRAITS)))
        x[:, 0], x[:, 1] = 1, y + rng.normal(0, 0.7, 20)
        texts.append((x, y))
    field = fit_field(texts)
    right = np.mean([(field.decode(x) == y).mean() for x, y in texts])
    alone = np.mean([((x[:, 1] > 0.5) == y).mean() for x, y in texts])  # the best that lines can do without neighbours
    assert field.steps[0, 0] + field.steps[1, 1] > field.steps[0, 1] + field.steps[1, 0] and right > alone + 0.05
