"""Corpus operators against the libraries, brute force, round trips and held-out labels, with odd rows."""

from __future__ import annotations

import collections
import gzip
import itertools
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidepool.llm import (bitplanes, language_id, mixing, near_duplicates, packing, prefix_counts, quality_rules, tokens,
                          topk_search, toxicity, warc)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, score string"
# Made-up texts for the tests: null, empty, spaces, one word, copies, repeated rows, a null id and special strings.
BASE = " ".join(f"word{i} stands here." for i in range(60))
ROWS = [(1, None, None, None, "x"), (2, "", "en", "a", None), (3, " \n ", "en", "a", "x"), (4, "alone", "en", "b", "x"),
        (5, BASE, "en", "a", "x"), (6, BASE + " more", "en", None, "x"), (7, BASE.upper(), None, "a", "x"), (7, BASE.upper(), None, "a", "x"),
        (None, "<|endoftext|> é漢字 😀 it's 12,5", "de", "b", "x"), (9, "long " * 30_000, "en", "c", "x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_ids_are_the_librarys(name):
    path = tokens.tokenizer_path(name)
    library, ours = Tokenizer.from_file(path), tokens.IdEncoder(path)

    @settings(max_examples=200, deadline=None)
    @given(st.lists(st.text(st.sampled_from("ab 1.,'s\n\té漢_!\x1cİ<|>") | st.characters(codec="utf-8"), max_size=30), max_size=4))
    def same(texts):
        want = [np.array(e.ids, dtype="<u4").tobytes() for e in library.encode_batch(texts, add_special_tokens=False)]
        assert ours.encode(texts) == want

    same()


def test_every_prefix_has_the_librarys_count(spark, docs):
    model = sentencepiece.SentencePieceProcessor(model_file=tokens.tokenizer_path("piece_bpe_32k.model"))
    texts = [t or "" for _, t, *_ in ROWS[:-1]]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in prefix_counts.prefix_token_counts(frame).collect():
        text = texts[r.doc_id]
        assert r.prefix_tokens == [len(model.encode(text[:j])) for j in range(len(text) + 1)]
    counts = prefix_counts.prefix_token_counts(docs)
    assert counts.count() == len(ROWS)
    kept = counts.filter("doc_id = 9").select(prefix_counts.characters_within(F.col("prefix_tokens"), 100).alias("n")).first().n
    assert len(model.encode(ROWS[-1][1][:kept])) <= 100 < len(model.encode(ROWS[-1][1][:kept + 5]))


def test_packed_pieces_cover_each_id_once(docs):
    pieces = packing.pack_documents(docs).toPandas()
    library = Tokenizer.from_file(tokens.tokenizer_path("byte_bpe_50k.json"))
    want = collections.Counter((r[0], tuple([*library.encode(r[1] or "", add_special_tokens=False).ids, 0])) for r in ROWS)
    size = pieces.ids.map(len) // 4
    ordered = pieces.assign(size=size).sort_values(["sequence_id", "offset"])
    assert ((ordered.groupby("sequence_id")["size"].cumsum() - ordered["size"]) == ordered.offset).all()
    assert ordered.groupby("sequence_id")["size"].sum().max() <= 1024
    for (doc, ids), copies in want.items():
        own = pieces[pieces.doc_id.isna() if doc is None else pieces.doc_id == doc].drop_duplicates("start").sort_values("start")
        assert tuple(np.frombuffer(b"".join(own.ids), "<u4")) == ids and copies <= 2


def test_id_files_round_trip(spark, docs, scratch):
    rng = np.random.default_rng(1)
    for ids in (np.zeros(3, np.uint32), rng.integers(0, 1 << 32, 1001, dtype=np.uint32), np.zeros(0, np.uint32)):
        assert (bitplanes.restore_chunk(bitplanes.shuffle_chunk(ids), len(ids)) == ids).all()
    bitplanes.write_ids(docs, f"{scratch}/ids")
    got = sorted(bitplanes.read_ids(spark, f"{scratch}/ids").collect(), key=lambda r: r.start)
    library, start = Tokenizer.from_file(tokens.tokenizer_path("word_bpe_49k.json")), 0
    for (doc, text, *_), r in zip(sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0)), got, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) == (doc, start, ids)
        start += len(ids)


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.integers(-4, 5, 6)]) for i in range(60)]
    odd = [(60, None), (61, [None, 1.0]), (62, [float("nan")] * 6), (63, [float("inf")] * 6), (None, [1.0] * 6), (64, []), (5, vectors[5][1])]
    got = topk_search.nearest_vectors(spark.createDataFrame(vectors + odd, "vec_id long, vector array<double>"), F.col("id") % 10 == 0, 4)
    usable = [*vectors, (64, [0.0] * 6), vectors[5]]
    want = [(q, n + 1, i, int(s)) for q, v in vectors if q % 10 == 0
            for n, (s, i) in enumerate(sorted(((-sum(map(float.__mul__, v, w)), i) for i, w in usable if i != q))[:4]) for s in [-s]]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_each_of_many_queries_has_its_own_neighbours(spark):
    vectors = np.random.default_rng(5).integers(-40, 41, (1300, 6)).astype(float)
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, vector array<double>")
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    want = {(q, n + 1, int(i), int(scores[q, i])) for q in range(1300) for n, i in enumerate(np.lexsort((np.arange(1300), -scores[q]))[:3])}
    assert set(map(tuple, topk_search.nearest_vectors(table, F.col("id") >= 0, 3).collect())) == want


def test_many_queries_need_bounded_memory():
    rng = np.random.default_rng(3)
    vectors = rng.integers(-256, 256, (4096, 64)).astype(float)
    batch = pa.RecordBatch.from_arrays([pa.array(np.arange(4096)), pa.array(list(vectors), pa.list_(pa.float64()))], names=["id", "vector"])
    tracemalloc.start()
    best = topk_search.local_scores(iter([batch]), np.arange(4096), vectors, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200e6
    scores = vectors[4000] @ vectors.T
    assert len(best) == 4096 and best[4000][0] <= np.delete(scores, 4000).max()


def _sets(text: str | None) -> set:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark, docs):
    rng = np.random.default_rng(5)
    rows = [(r[0], r[1]) for r in ROWS if r[0] is not None]
    for family in range(12):  # made-up families of texts with a few changed words
        words = [f"w{x}" for x in rng.integers(0, 500, 200)]
        for copy in range(5):
            changed = [f"c{family}{copy}" if rng.random() < 0.008 * copy else w for w in words]
            rows.append((100 + 10 * family + copy, " ".join(changed)))
    sets, root = {i: _sets(t) for i, t in rows}, {i: i for i, _ in rows}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.group_id) for r in near_duplicates.near_duplicate_groups(frame).collect()} == {
        i: (len(sets[i]), root[i]) for i in sets}
    stay = sorted(r.doc_id for r in near_duplicates.without_near_duplicates(frame).collect())
    assert stay == sorted({r for i, r in root.items()})


def test_copies_edited_separately_join_through_their_original(spark):
    # Made-up copies: each is like the original, and less like one another than the threshold.
    rng = np.random.default_rng(3)
    words = [f"w{x}" for x in rng.integers(0, 5000, 400)]
    rows = [(0, " ".join(words))]
    for copy in range(1, 401):
        edited = list(words)
        for n, at in enumerate(rng.choice(80, 5, replace=False)):
            edited[5 * at] = f"c{copy}x{n}"
        rows.append((copy, " ".join(edited)))
    sets = [_sets(t) for _, t in rows]
    assert all(len(sets[0] & s) >= 0.85 * len(sets[0] | s) for s in sets)
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.group_id for r in groups.collect()} == {0}


def test_buckets_across_partitions_are_paired_whole(spark, scratch):
    rows = [(bucket << 20 | n, b"%03d-%d" % (bucket, n)) for bucket in range(200) for n in range(3 + bucket % 3)]
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        got = near_duplicates._neighbours(spark.createDataFrame(rows, "key long, class binary"), scratch).collect()
    finally:
        spark.conf.set(setting, before)
    small = [[c for k, c in rows if k >> 20 == bucket] for bucket in range(200) if bucket % 3 < 2]
    assert {p for names in small for p in itertools.combinations(names, 2)} <= {(bytes(r.a), bytes(r.b)) for r in got if r.a}
    assert {r.bucket for r in got if r.a is None} == {bucket for bucket in range(200) if bucket % 3 == 2}


def test_pipeline_drops_copies_from_80_percent(spark):
    words = [f"w{i}" for i in range(400)]
    copy = [f"c{i}" if i % 50 == 10 else w for i, w in enumerate(words)]
    a, b = " ".join(words), " ".join(copy)
    assert 0.80 <= len(_sets(a) & _sets(b)) / len(_sets(a) | _sets(b)) < 0.85
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame([(1, a), (2, b)], "doc_id long, text string"), "")
    assert [r.doc_id for r in left.collect()] == [1]
    assert all((1 - (p / 100) ** near_duplicates.ROWS) ** near_duplicates.band_count(p) <= 1e-5 for p in (80, 85, 90))


def test_text_counts_equal_brute_force(docs):
    got = quality_rules.text_quality(docs).collect()
    assert len(got) == len(ROWS) and all(0 <= r.quality <= 1 for r in got)
    want = collections.Counter()
    for doc, text, *_ in ROWS:
        words, found = WORD.findall(text or ""), set()
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often = collections.Counter(windows)
        for i, w in enumerate(windows):
            found |= {i, i + 1, i + 2} if often[w] > 1 else set()
        want[doc, len(words), sum(map(len, words)), len(found)] += 1
    assert collections.Counter((r.doc_id, r.n_words, r.word_chars, r.n_repeat_words) for r in got) == want


def test_quality_agrees_with_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    share = quality_rules.document_quality(spark, sf001).drop("quality").join(labels, "doc_id").filter("not base_failed").agg(
        F.avg((F.col("kept").cast("int") == F.col("quality")).cast("int")).alias("share")).first().share
    assert share >= 0.95


def test_mix_meets_targets(spark, docs, sf001):
    mix = mixing.document_mix(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "source"), "doc_id")
    assert mix.filter("taken > 3 * size").isEmpty()
    for r in mix.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= max(0.02 * r.target, 2 * mixing.BLOCK_WORDS)
    assert mixing.target_sizes({"a": 10, "b": 90}, {"a": 9, "b": 1}) == {"a": 30.0, "b": 70.0}
    order = [r.x for r in spark.range(1000).select(mixing.permuted(F.col("id"), F.lit(1000).cast("long"), F.lit(5)).alias("x")).collect()]
    assert sorted(order) == list(range(1000)) and order != sorted(order)
    mixed = mixing.mixed_texts(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0


def test_disguised_words_are_restored(spark, sf001):
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("text")
    restorer = toxicity.Restorer(toxicity.character_counts(texts))
    # Made-up disguises of words that the texts have.
    assert restorer.restore("an 1d10t and a m0r0n") == "an idiot and a moron"
    assert restorer.restore("that i d i o t there") == "that idiot there"
    assert restorer.restore("Nothing to restore.") == "nothing to restore."


def test_toxicity_and_language_on_held_out_documents(spark, sf001):
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").join(
        spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    toxic = toxicity.document_toxicity(spark, sf001).join(known, "doc_id").filter("held_out")
    assert toxic.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] >= 0.9
    lang = language_id.document_languages(spark, sf001).join(known, "doc_id").filter("held_out")
    assert lang.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.97


def test_odd_rows_have_scores(spark, docs):
    labels = spark.createDataFrame([(5, 1), (4, 0), (6, None), (None, 1)], "doc_id long, toxic int")
    scores = toxicity.score_toxicity(docs, labels, keep_columns=True)
    assert scores.select("row.*").columns == docs.columns and scores.filter("score between 0 and 1").count() == len(ROWS)
    langs = {(r.doc_id, r.lang_pred) for r in language_id.identify_language(docs).collect()}
    assert {(1, "und"), (2, "und"), (3, "und"), (5, "en")} <= langs


def test_empty_tables(spark, docs, scratch):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int")
    bitplanes.write_ids(none, f"{scratch}/ids")
    results = [toxicity.score_toxicity(none, labels), language_id.identify_language(none), prefix_counts.prefix_token_counts(none),
               packing.pack_documents(none), near_duplicates.near_duplicate_groups(none), quality_rules.text_quality(none),
               mixing.mixed_texts(none), bitplanes.read_ids(spark, f"{scratch}/ids"),
               topk_search.nearest_vectors(spark.createDataFrame([], "vec_id long, vector array<double>"), F.lit(True))]
    assert [r.count() for r in results] == [0] * len(results)


def test_web_archive_derivatives(spark):
    # A made-up response; the others are damaged, of another type, or null.
    page = '<title>A &amp; B</title><script>x("</p>")</script><p>One <b>two</b></p><!-- no --><a href="/next">three</a>'.encode("latin-1")
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nServer: s\r\n\r\n" + page
    record = (b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a/\r\n"
              b"WARC-Payload-Digest: sha1:X\r\nContent-Length: " + str(len(http)).encode() + b"\r\n\r\n" + http + b"\r\n\r\n")
    rows = [(1, record), (2, b"junk"), (3, None), (4, record.replace(b"response", b"request"))]
    got = warc.derive_records(spark.createDataFrame(rows, "page long, record binary"), "page").collect()
    assert sorted((r.page, r.record_type or "") for r in got) == [(1, "conversion"), (1, "metadata"), (2, ""), (3, ""), (4, "")]
    for r in (r for r in got if r.record_type):
        head, _, block = bytes(r.record).partition(b"\r\n\r\n")
        assert r.refers_to == "<urn:uuid:1>" and warc.digest(block[:-4]) == r.block_digest and r.block_digest.encode() in head
        if r.record_type == "conversion":
            assert block[:-4].decode() == "A & B\nOne two\nthree"
        else:
            assert b"source-header-server: s\r\nsource-payload-digest: sha1:X\r\ntitle: A & B\r\noutlink: /next" in block


def test_web_archive_bodies_are_unpacked():
    # Made-up responses, stored as received: in chunks, compressed, both, and with headers that no longer hold.
    page = b"<title>T</title><p>One two three</p><a href='/next'>four</a>"
    def chunks(body):
        return b"%x;x=1\r\n%b\r\n%X\r\n%b\r\n0\r\n\r\n" % (20, body[:20], len(body) - 20, body[20:])
    chunked, zipped = b"Transfer-Encoding: chunked\r\n", b"Content-Encoding: gzip\r\n"
    for head, body in [(chunked, chunks(page)), (zipped, gzip.compress(page)), (zipped + chunked, chunks(gzip.compress(page))),
                       (b"Content-Encoding: deflate\r\n", zlib.compress(page)), (zipped + chunked, page)]:
        record = b"WARC/1.1\r\nWARC-Type: response\r\n\r\nHTTP/1.1 200 OK\r\n" + head + b"\r\n" + body
        metadata, conversion = (r["record"].partition(b"\r\n\r\n")[2] for r in warc.derived(record))
        assert b"title: T\r\noutlink: /next" in metadata and conversion.strip() == b"T\nOne two three\nfour"


def test_checksum_of_ids_is_that_of_zlib(spark):
    assert spark.sql("select crc32(X'01000000')").first()[0] == zlib.crc32(b"\x01\0\0\0")
