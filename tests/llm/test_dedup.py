import hashlib
import random
import uuid

import pyarrow as pa
from rows import by_id, documents, prose

from siteledger.llm.digest_index import DigestIndex
from siteledger.llm.near_dedup import find_near_duplicates, pack, shingles, similarities, unpack, weighted_jaccard
from siteledger.session import run_folder


def new_index(spark):
    return DigestIndex(spark, "digests_" + uuid.uuid4().hex, run_folder(spark, "index"), 4)


def test_exact_copies_in_one_batch(spark):
    long = "word " * 200_000
    rows = [(1, "A b"), (2, "a B"), (5, "a b"), (3, "Äb"), (4, "äb"), (6, None), (7, ""), (8, long), (9, long), (9, long)]
    got = by_id(new_index(spark).add(documents(spark, rows)))
    assert [(i, got[i].keep_id, got[i].group_size, got[i].kept) for i in sorted(got)] == [
        (1, 5, 3, False), (2, 5, 3, False), (3, 3, 1, True), (4, 4, 1, True), (5, 5, 3, True),
        (6, 7, 2, False), (7, 7, 2, True), (8, 9, 3, False), (9, 9, 3, True),
    ]
    assert got[3].text_sha256 == hashlib.sha256("Äb".encode()).hexdigest()


def test_index_remembers_earlier_batches_and_repeats(spark):
    index = new_index(spark)
    assert index.add(documents(spark, [])).count() == 0
    index.add(documents(spark, [(10, "first"), (11, "second")])).collect()
    for _ in range(2):  # the same batch again, as after a failure
        got = by_id(index.add(documents(spark, [(20, "FIRST"), (21, "third"), (5, "third")])))
        assert {i: (r.keep_id, r.kept) for i, r in got.items()} == {20: (10, False), 21: (21, True), 5: (21, False)}
    assert index.rows().count() == 3
    where = next(r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {index.table}").collect() if r.col_name == "Location")
    reopened = DigestIndex(spark, "again_" + uuid.uuid4().hex, where, 4)
    assert reopened.rows().count() == 3


def near_copies(rng, text, n, edits):
    for _ in range(n):
        words = text.split()
        for at in rng.sample(range(len(words)), edits):
            words[at] = "changed" + str(rng.random())
        yield " ".join(words)


def test_documents_without_an_id_are_kept_or_dropped(spark):
    rng = random.Random(4)
    texts = [prose(rng, 30) for _ in range(3)]
    docs = documents(spark, [(None, texts[0]), (None, texts[1]), (1, texts[1]), (2, texts[2])])
    for found in (new_index(spark).add(docs), find_near_duplicates(docs)):
        assert sorted((r.doc_id or 0, r.kept) for r in found.select("doc_id", "kept").collect()) == [(0, False), (0, True), (1, True), (2, True)]


def test_near_copies_are_grouped_and_other_texts_left_alone(spark):
    rng = random.Random(4)
    texts = [prose(rng, rng.randint(60, 300)) for _ in range(300)]
    groups = [[t] for t in texts]
    for g in groups[:60]:
        g.extend(near_copies(rng, g[0], rng.randint(1, 3), 1))
    groups[60].extend(near_copies(rng, groups[60][0] + " " + prose(rng, 400), 250, 2))  # a family with over a third of all rows
    first = groups[60].pop(0)
    passage = prose(rng, 60)
    for g in groups[100:200]:
        g[0] += " " + passage  # shared by many texts that are otherwise different
    groups.append([first])
    rows, truth = [], {}
    for k, g in enumerate(groups):
        for t in g:
            rows.append((len(rows), t))
            truth[len(rows) - 1] = k
    got = by_id(find_near_duplicates(documents(spark, rows)))
    smallest = {}
    for i, k in truth.items():
        smallest.setdefault(k, i)
    wrong = [i for i, k in truth.items() if got[i].class_id != smallest[k]]
    merged = [i for i in wrong if truth[got[i].class_id] != truth[i]]
    assert not merged and len(wrong) <= 2, (merged, wrong)
    assert got[smallest[60]].class_size == 250 and sum(r.kept for r in got.values()) <= len(groups) + 2


def test_family_whose_members_are_partly_dissimilar(spark):
    """Members differ from the original by up to ten words, so many pairs, also with a leader, are no links."""
    import numpy as np

    rng = random.Random(8)
    texts = []
    for words, n in ((300, 350), (200, 40), (250, 12)):
        original = prose(rng, words)
        for _ in range(n):
            texts += near_copies(rng, original, 1, rng.randint(1, words // 30))
    hashes = [shingles(t) for t in texts]
    frequency = np.bincount(np.concatenate([np.unique(h & 0xFFFF) for h in hashes]), minlength=1 << 16)
    weights = np.clip(np.log10(len(texts) / np.maximum(frequency, 1)), 0.5, 1)
    linked = (similarities(hashes, hashes, weights) >= 0.8) | (similarities(hashes, hashes, np.ones(1 << 16)) >= 0.8)
    parent, before = np.arange(len(texts)), None
    while before is None or (parent != before).any():  # the smallest label among neighbours, until nothing changes
        parent, before = np.where(linked, parent, len(texts)).min(axis=1), parent
    assert 3 < len(set(parent)) < len(texts) / 2
    got = by_id(find_near_duplicates(documents(spark, list(enumerate(texts)))))
    wrong = [i for i in got if got[i].class_id != parent[i]]
    assert len(wrong) <= 1, wrong


def test_members_of_a_very_large_family_are_linked_by_plain_similarity(spark):
    """A third of all rows are alike at little over 0.8, a similarity that must count whatever the family's share."""
    rng = random.Random(12)
    texts = [prose(rng, 300) for _ in range(200)]
    original = prose(rng, 300)
    for _ in range(100):
        texts += near_copies(rng, original, 1, 3)
    words = [t.lower().split() for t in texts]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in words]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) >= 0.8 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if k == high else k for k in label]
    assert label.count(200) == 100
    got = by_id(find_near_duplicates(documents(spark, list(enumerate(texts)))))
    assert [got[i].class_id for i in range(len(texts))] == label


def test_near_dedup_odd_rows(spark):
    short = [(1, None), (2, ""), (3, " \n"), (4, "one two"), (5, "One  two"), (6, "x " * 100_000), (7, "x " * 100_000 + "y"), (8, "same"), (8, "same")]
    got = by_id(find_near_duplicates(documents(spark, short)))
    assert {i: r.class_id for i, r in got.items()} == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 6, 8: 8}
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_packed_shingles_come_back():
    for text in ("a", "one two three four five six", "la " * 50, prose(random.Random(1), 5000)):
        assert (unpack(pa.scalar(pack(shingles(text)))) == shingles(text)).all()


def test_weighted_jaccard_counts_repeats():
    import numpy as np

    flat = np.ones(1 << 16)
    a, b = shingles("a b c d e f"), shingles("a b c d e g")
    assert len(a) == 2 and weighted_jaccard(a, b, flat) == 1 / 3
    assert weighted_jaccard(np.array([1, 1, 2], np.uint32), np.array([1, 2, 2], np.uint32), flat) == 0.5


def test_similarities_in_blocks_equal_single_ones():
    import numpy as np

    rng = random.Random(5)
    weights = np.random.default_rng(1).uniform(0.5, 1, 1 << 16)
    texts = [shingles(" ".join(rng.choices("a b c", k=rng.randint(1, 400)))) for _ in range(12)] + [shingles(prose(rng, 3000)), shingles("x " * 5000)]
    got = similarities(texts, texts[3:], weights)
    assert np.allclose(got, [[weighted_jaccard(a, b, weights) for b in texts[3:]] for a in texts])
