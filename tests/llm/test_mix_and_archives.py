import gzip
import os
import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F
from rows import by_id, documents, prose

from siteledger.llm.archives import convert_arc, read_arc, read_warc, write_warc
from siteledger.llm.curriculum import mixed_documents, plan_mix
from siteledger.session import run_folder


@pytest.fixture
def several_files(spark):
    """Small results are written to as many files as there are partitions."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def mix_rows():
    sources = {"a": 30, "b": 300, "c": 30, None: 60}
    rows = [(s, n) for s, count in sources.items() for n in range(count)]
    return [(i, "w " * (1 + n % 7), "en", s) for i, (s, n) in enumerate(rows)] + [(9000, None, "en", "a"), (9001, " ", "en", "b")]


def test_targets_repeats_and_positions(spark):
    rows = mix_rows()
    docs = documents(spark, rows)
    got = by_id(plan_mix(docs))
    size = {i: len((t or "").split()) for i, t, *_ in rows}
    per = {s: sum(size[r[0]] for r in rows if r[3] == s) for s in ("a", "b", "c", None)}
    total, weight = sum(per.values()), {"a": 1, "b": 2, "c": 3, None: 1}
    target, full = {}, set()
    while True:  # share by weight, fix what exceeds three times its source, share the rest again
        left = total - sum(3 * per[s] for s in full)
        open_ = [s for s in per if s not in full]
        target = {s: 3 * per[s] if s in full else left * weight[s] / sum(weight[o] for o in open_) for s in per}
        over = {s for s in open_ if target[s] > 3 * per[s]}
        if not over:
            break
        full |= over
    assert full
    for s in per:
        mine = [got[r[0]] for r in rows if r[3] == s]
        assert all(abs(r.target - target[s]) < 1e-6 and r.source_size == per[s] for r in mine)
        assert abs(sum(r.taken for r in mine) - target[s]) <= 7
    assert all(r.size == size[i] and r.taken <= 3 * r.size and len(r.positions) == r.copies for i, r in got.items())
    assert all(0 <= p <= 1 for r in got.values() for p in r.positions)
    assert got == by_id(plan_mix(docs.repartition(5)))  # reruns agree
    mixed = mixed_documents(docs)
    assert mixed.columns == [*docs.columns, "position"] and mixed.count() == sum(r.copies for r in got.values())
    assert plan_mix(docs.limit(0)).count() == 0
    same_id = documents(spark, [(1, "w " * n, "en", "a") for n in range(1, 40)] + [(2, "w " * 9, "en", "b")] * 50)
    runs = [sorted((r.size, r.copies, r.positions) for r in plan_mix(same_id.repartition(n)).collect()) for n in (1, 5)]
    assert runs[0] == runs[1]


def test_curriculum_moves_weight_over_time(spark):
    docs = documents(spark, [(i, "one two three", "en", "abc"[i % 3]) for i in range(3000)])
    early = by_id(plan_mix(docs).selectExpr("doc_id", "explode(positions) AS p").where("p < 0.5").groupBy((F.col("doc_id") % 3).alias("s")).count(), "s")
    # The sources' 500, 1000 and 1500 documents, times the share of their weight that lies in the first half.
    assert all(abs(early[s]["count"] - n) < 10 for s, n in enumerate((500 * 0.625, 1000 * 0.5, 1500 * 0.375)))


def arc(version, records):
    """A made-up ARC file."""
    fields = {1: b"URL IP-address Archive-date Content-type Archive-length", 2: b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}[version]
    more = b" 200 - - 0 f.arc" if version == 2 else b""
    about = b"%d 0 test\n%s\n\n" % (version, fields)
    out = b"filedesc://f.arc 0.0.0.0 20010203040506 text/plain%s %d\n%s" % (more, len(about), about)
    for url, block in records:
        out += b"%s 192.0.2.1 20010203040506 text/html%s %d\n%s\n" % (url, more, len(block), block)
    return out


def http(number, payload):
    return b"HTTP/1.0 200 OK\r\nX-Page-Id: %d\r\n\r\n%s" % (number, payload)


def test_archives_convert_and_read_back(spark):
    tricky = b"\r\n\r\nWARC/1.0\r\nContent-Length: 3\r\n\r\nhttp://x 1.1.1.1 20010101000000 text/html 9\n"
    latin = "é".encode("latin-1")  # bytes that are not UTF-8 stay as they are
    files = spark.createDataFrame(
        [
            ("one.arc", arc(1, [(b"http://a/with space", http(1, b"same")), (b"http://b", http(2, tricky)), (b"http://c", http(3, b""))])),
            ("two.arc.gz", gzip.compress(arc(2, [(b"http://d", http(4, b"same")), (b"http://e", http(5, latin)), (b"http://f", http(6, b"")), (b"http://g", http(7, b"same"))]))),
            ("empty.arc", arc(1, [])),
        ],
        "path string, content binary",
    )
    assert by_id(read_arc(files), "url")["http://a/with space"].time == "2001-02-03T04:05:06Z"
    number = F.regexp_extract(F.col("http").cast("string"), r"X-Page-Id: (\d+)", 1).cast("long")
    for least, expected in ((0, {1: 7, 4: 7, 3: 6}), (1, {1: 7, 4: 7})):
        folder = run_folder(spark, "warc-test")
        write_warc(convert_arc(files, number, least), folder, records_per_file=2)
        got = by_id(read_warc(spark, folder), "number")
        assert {n: r.refers_to for n, r in got.items() if r.record_type == "revisit"} == expected
        assert {n: r.payload_bytes for n, r in got.items()} == {1: 4, 2: len(tricky), 3: 0, 4: 4, 5: 1, 6: 0, 7: 4}
        assert len({r.record_id for r in got.values()}) == 7 and got[1].payload_digest == got[7].payload_digest
    assert convert_arc(files.limit(0), number).count() == 0


def test_pipeline_keeps_clean_documents(spark, several_files):
    rng = random.Random(8)
    folder = run_folder(spark, "pipeline-test")
    texts = ["\n".join(prose(rng, 40) for _ in range(3)) for _ in range(120)]
    junk = [t.upper().replace(" ", "!! ") for t in texts[:40]]
    rows = [(i, t, "en", "s") for i, t in enumerate([*texts, *junk, texts[0].upper(), texts[1], texts[2] + " more", None, ""])]
    docs = documents(spark, rows)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 120)) for i in range(160)], "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
    left = {r.doc_id for r in docs.collect()}
    assert set(range(3, 120)) <= left and not left & set(range(120, 160)) and len(left & {1, 161}) == 1 and len(left & {2, 162}) == 1
    if os.environ.get("TOKENIZER_DIR"):
        result = corpus_pipeline.run(spark, folder)
        assert {"doc_id", "position", "ids"} <= set(result.columns) and set(range(3, 120)) <= {r.doc_id for r in result.collect()}
        parts = {}
        for r in result.select("position", F.input_file_name().alias("file")).collect():
            parts.setdefault(r.file.rsplit("/", 1)[1], []).append(r.position)
        in_order = [p for name in sorted(parts) for p in parts[name]]
        assert len(parts) > 1 and in_order == sorted(in_order)  # the files follow the training order


def test_stages_take_repeated_rows_and_null_ids(spark):
    rng = random.Random(3)
    texts = [prose(rng, 80) for _ in range(4)]
    rows = [(1, texts[0])] * 3 + [(None, texts[1])] * 2 + [(None, texts[2]), (2, texts[3])]
    docs = documents(spark, [(i, t, "en", "web") for i, t in rows])
    found = lambda df: sorted(r.text for r in df.collect())
    assert found(corpus_pipeline.drop_exact_copies(spark, docs, "")) == sorted(texts)
    assert found(corpus_pipeline.drop_near_copies(spark, docs, "")) == sorted(texts)
    # A single source is taken once as a whole, also where the input has columns named like the stage's own.
    for more in ({}, {"row_key": F.lit(1), "_mix_at": F.lit(1), "_mix_id": F.lit(1), "position": F.lit(7.0), "d": F.lit(1), "m": F.lit(1)}):
        mixed = corpus_pipeline.mix_to_targets(spark, docs.withColumns(more) if more else docs, "")
        assert set(mixed.columns) == {*docs.columns, *more, "position"} and found(mixed) == sorted(t for _, t in rows)
