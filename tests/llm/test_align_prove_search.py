"""Token alignment, the dataset manifest and vector search against plain versions of themselves."""

import os
import random
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from pyspark.sql import functions as F
from rows import documents, prose
from tokenizers import Tokenizer

from siteledger.llm.manifest import fold, prove_rows, row_digest
from siteledger.llm.token_alignment import align_tokens, rate_links
from siteledger.llm.vector_search import scaled_vectors, search

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def plain_alignment(text):
    """Ids of both sides and all overlapping occurrences, by comparing every token with every other."""
    a = Tokenizer.from_file(BYTES)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    sides = []
    encoded = a.encode(" " + text, add_special_tokens=False)
    ends, at = [], 0
    for i, token in zip(encoded.ids, encoded.tokens):
        at += len(token)  # a byte-level token has a character for each byte
        ends.append((i, at - len(token), at))
    sides.append(ends)
    ends, at = [], 0
    for i in b.encode(text):
        size = 1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode())
        at += size
        ends.append((i, at - size, at))
    sides.append(ends)
    links = [(i, j) for i, s, e in sides[0] for j, t, f in sides[1] if s < f and t < e]
    cuts = sorted({e for _, _, e in sides[0]} & {e for _, _, e in sides[1]})
    groups = [[[str(i) for i, s, e in side if low <= s and e <= high] for side in sides] for low, high in zip([0, *cuts], cuts)]
    return sides, links, ";".join("|".join(map(",".join, g)) for g in groups)


def test_alignment_equals_comparing_every_pair_of_tokens(spark):
    rng = random.Random(3)
    texts = [prose(rng, 40) for _ in range(6)] + [
        None, "", " ", "naïve 東京 🙂 tokenisation!", "a <|endoftext|> b </s> c", "two  spaces\n\n\tand\r\nbreaks", "x" + " " * 2500 + "y", "wordwithoutend" * 40,
    ]
    texts += [texts[0], "a mark that the vocabulary reads as a space: ▁"]
    docs = documents(spark, list(enumerate(texts)))
    found = {r.doc_id: r for r in align_tokens(docs, BYTES, PIECES).collect()}
    rated = [{r.doc_id: r for r in rate_links(align_tokens(docs, BYTES, PIECES), n).collect()} for n in (500_000, 20, 0)]
    plain = {i: plain_alignment(t) for i, t in enumerate(texts) if t and "▁" not in t}
    counts = Counter(p for _, links, _ in plain.values() for p in set(links))
    best = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    for i in range(len(texts)):
        (a, b), links, groups = plain.get(i, (([], []), [], ""))
        r = found[i]
        assert (r.n_a, r.n_b, r.n_links, r.groups) == (len(a), len(b), len(links), groups)
        assert r.n_groups == (groups.count(";") + 1 if groups else 0)
        for ratings in rated:  # whether pairs are looked up or joined
            assert (ratings[i].n_best, ratings[i].count_sum) == (sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links))


def test_alignment_of_no_documents(spark):
    assert rate_links(align_tokens(documents(spark, []), BYTES, PIECES)).count() == 0


def plain_tree(nodes):
    """The root of a list of digests."""
    while len(nodes) > 1:
        nodes = [sha256("".join(nodes[i : i + 2]).encode()).hexdigest() for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("height", [2, 10])
def test_manifest_proves_right_rows_and_no_others(spark, height):
    rows = [(i, f"text {i}", lang) for i, lang in enumerate(["en"] * 21 + ["de"] * 4 + [None] * 3 + ["", "zz"])]
    rows += [(3, "text 3", "en"), (3, "text 3", "en"), (None, None, "en"), (2**60 + 1, "", "en")]
    docs = documents(spark, rows)
    leaf = row_digest(F.col("doc_id"), F.col("lang"), F.col("text"))
    changed = F.when(F.col("doc_id") % 5 == 0, row_digest(F.col("doc_id"), F.col("lang"), F.lit("made up for this test"))).otherwise(leaf)
    found = prove_rows(docs.withColumns({"leaf": leaf, "claimed": changed}), height).collect()
    assert len(found) == len(rows)

    show = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    digest = lambda r: sha256("".join(map(show, (r[0], r[2], r[1]))).encode()).hexdigest()
    by_lang = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        by_lang.setdefault(r[2], []).append(digest(r))
    subroots = {lang: plain_tree(by_lang[lang]) for lang in sorted(by_lang, key=lambda x: (x is not None, x or ""))}
    root = plain_tree(list(subroots.values()))
    lang_of = {digest(r): r[2] for r in rows}
    for r in found:
        assert (r.root, r.subroot) == (root, subroots[lang_of[r.leaf]]) and fold(r.leaf, r.proof) == root
        assert r.verified == (r.folded_root == root) == (r.doc_id is None or r.doc_id % 5 != 0)


def test_manifest_of_one_row_and_of_none(spark):
    docs = documents(spark, [(1, "alone", "en")]).withColumn("leaf", row_digest(F.col("text")))
    only = prove_rows(docs.withColumn("claimed", F.col("leaf"))).first()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.proof.strip() == "" and only.verified
    assert prove_rows(docs.withColumn("claimed", F.col("leaf")).limit(0)).count() == 0


def test_search_equals_sorting_all_scores(spark):
    rng = random.Random(5)
    vectors = [(i, [float(rng.randint(-3, 3)) for _ in range(6)]) for i in range(300)]  # many ties
    vectors += [(301, [1.0, 2.0]), (302, []), (303, None), (304, [None] * 6), (305, [float("nan")] * 6), (306, [float("inf")] * 6), (None, [9.0] * 6), (7, vectors[7][1])]
    table = scaled_vectors(spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>").withColumn("score", F.lit("x")).repartition(5), scale=4)
    usable = [(i, [int(4 * x) for x in v]) for i, v in vectors if i is not None and v is not None and i not in (304, 305, 306)]
    expected = []
    for i, v in usable:
        if i % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in usable if j != i)[:10]
            expected += [(i, n + 1, j, -s) for n, (s, j) in enumerate(scores)]
    for block in (1000, 2):
        assert sorted(map(tuple, search(table, table.where("vec_id % 50 = 0"), block=block).collect())) == expected
    assert search(table, table.limit(0)).count() == search(table.limit(0), table).count() == 0
    assert {r["count"] for r in search(table.limit(4), table.limit(4), k=9).groupBy("query_id").count().collect()} == {3}
