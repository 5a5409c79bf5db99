"""Filter audit, phrase mining and set join against plain versions, over small texts made up for the tests."""

from __future__ import annotations

import collections
import itertools
import random
import re
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tidepool.llm import filter_audit, phrases, set_join
from tidepool.llm.words import WHITE_SPACE

# The column names clash with those that the operators use inside.
DOCS = "doc_id long, text string, lang string, source string, part string, mask string, a int, class int"
LABELS = "doc_id long, quality int, toxic int"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words_of(text: str | None) -> list[str]:
    return re.findall(rf"[^{re.escape(WHITE_SPACE)}]+", text or "")


def frame(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, "x", "y", 1, None) for i, t, lang, source in rows], DOCS)


def made_texts(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    base = [" ".join(f"w{rng.randrange(400)}" for _ in range(size)) for size in (3, 7, 12, 40, 90, 260, 300)]
    out = []
    for _ in range(n):
        words = rng.choice(base).split()
        for _ in range(rng.randrange(6)):
            at = rng.randrange(len(words))
            words[at:at + rng.randrange(2)] = [f"w{rng.randrange(400)}"]
        out.append(" ".join(words))
    return out


# -- filter audit ------------------------------------------------------------------------

def plain_audit(rows, labels):
    first = {}
    for i, text, _, _ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    fails = {}
    for i, text, _, source in rows:
        t, words = text or "", words_of(text)
        fails[i] = (source or "", "".join(letter for letter, failed in zip("ABCDE", [
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
            bool(re.search(r"[#$%&*|]", t)), first[t] < i], strict=True) if failed))
    out = {}
    shares = collections.Counter()
    for order in map("".join, itertools.permutations("ABCDE")):
        for part in {p for p, _ in fails.values()}:
            left = [i for i, (p, _) in fails.items() if p == part]
            total = list(left)
            for step, letter in enumerate(order, 1):
                gone = [i for i in left if letter in fails[i][1]]
                left = [i for i in left if letter not in fails[i][1]]
                shares[part, letter] += len(gone)
                out[part, order, step] = [len(left), len(gone), sum(letter in fails[i][1] for i in total) - len(gone),
                                          sum(fails[i][1] == letter for i in total), sum(labels.get(i, (0, 0))[0] == 1 for i in gone),
                                          sum(labels.get(i, (0, 0))[1] == 1 for i in gone)]
    return {(p, o, s): (*v, shares[p, o[s - 1]]) for (p, o, s), v in out.items()}


def test_every_filter_order_equals_filtering_in_that_order(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "One Two # three", *[" ".join(f"t{rng.randrange(k)}" for _ in range(220)) for k in (20, 90, 5000, 5000)]]
    texts += [texts[-1].upper(), texts[-1] + " 5%", texts[-2] + " Ä漢字"]
    rows = [(i, rng.choice(texts), "en", rng.choice(["s1", "s2", "", None])) for i in range(120)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 120, 2)}
    masks = filter_audit.text_filter_masks(frame(spark, rows), spark.createDataFrame([(i, *v) for i, v in labels.items()], LABELS))
    got = {(r.part, r.filter_order, r.step): tuple(r[3:]) for r in filter_audit.audit_orders(masks, "ABCDE").collect()}
    assert got == plain_audit(rows, labels)


def test_filter_audit_of_no_documents_is_empty_and_repeated_rows_are_copies(spark):
    labels = spark.createDataFrame([], LABELS)
    assert filter_audit.audit_orders(filter_audit.text_filter_masks(frame(spark, []), labels), "ABCDE").isEmpty()
    masks = filter_audit.text_filter_masks(frame(spark, [(1, "x", None, None)] * 3 + [(None, "y", None, None)]), labels)
    first = filter_audit.audit_orders(masks, "ABCDE").filter("filter_order = 'EABCD' and step = 1").first()
    assert (first.part, first.removed, first.kept) == ("", 2, 2)


def test_words_of_a_long_text_are_counted_in_blocks(monkeypatch):
    text = b" ".join(b"w%d" % (i % 700) for i in range(5000)) + b"\x0bend"
    monkeypatch.setattr(filter_audit, "BLOCK", 1 << 10)
    assert filter_audit._word_counts(text) == (5001, 701)


# -- phrases -----------------------------------------------------------------------------

def plain_phrases(rows, least):
    counts, sizes = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for n in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    return {g: {p: a for p, a in c.items() if a >= least} for g, c in counts.items()}, sizes


def plain_scores(counts, n):
    found = []
    for p, a in counts.items():
        if len(p) < 2 or any(b >= a and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in counts.items()):
            continue
        score, k = min((1000 * a * n // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
        found.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
    return [(" ".join([p.decode()]), -a, left, right, n, -score) for score, a, p, left, right in sorted(found)]


@pytest.fixture(scope="module")
def spoken():
    rng = random.Random(8)
    idioms = ["by and large", "kick the bucket now please", "New York", "new york city", "漢字 ist schön", "a\ta"]
    rows = [(1, None, "en", None), (2, "", None, None), (3, " .,\n", "en", None), (None, "by  and\tlarge; BY AND. large", "en", None)]
    for i in range(300):
        words = [rng.choice(idioms) if rng.random() < 0.4 else f"w{rng.randrange(25)}" for _ in range(rng.randrange(40))]
        rows.append((i, "".join(w + rng.choice([" ", " ", " ", ", ", ".", "\n", "  "]) for w in words), rng.choice(["en", "de", None]), "s"))
    return rows + rows[-3:]


@pytest.mark.parametrize("shards", [1, 3])
def test_phrases_and_scores_equal_counting_all(spark, spoken, shards):
    from pyspark.sql import functions as F

    found = phrases.frequent_phrases(frame(spark, spoken), F.coalesce("lang", F.lit("und")), least=20, shards=shards, filter_bits=1 << 12).persist()
    counts, sizes = plain_phrases(spoken, 20)
    got = {(r.group, r.phrase): r["count"] for r in found.collect()}
    assert got == {(g, " ".join(p)): a for g, own in counts.items() for p, a in own.items()} | {(g, None): n for g, n in sizes.items()}
    assert max(len(p) for own in counts.values() for p in own) == 5
    scored = phrases.scored_phrases(found, most=15)
    for group in counts:
        got = [tuple(r) for r in scored.filter(F.col("group") == group).orderBy("rank").select("phrase", "a", "l", "r", "n", "score").collect()]
        assert got == plain_scores(counts[group], sizes[group])[:15]


class Task:
    """A stand-in for a table whose work runs right here."""
    sparkSession = sparkContext = property(lambda self: self)
    broadcast = staticmethod(lambda value: SimpleNamespace(value=value))
    mapInArrow = staticmethod(lambda work, schema: work)


def test_naming_phrases_takes_little_memory():
    words = 1_000_000
    batch = pa.record_batch({"group": ["x"], "text": [" ".join(f"w{i % 1000}" for i in range(words))]})
    work = phrases._count_named(Task(), phrases.PhraseFilter(size=1 << 12).packed(), 1 << 12)
    tracemalloc.start()
    try:
        named = [row for out in work(iter([batch])) for row in out.to_pylist()]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert named == [{"group": "x", "phrase": None, "count": words}]
    assert peak < 80 * words


def test_no_texts_have_no_phrases(spark):
    from pyspark.sql import functions as F

    assert phrases.scored_phrases(phrases.frequent_phrases(frame(spark, []), F.lit("x"))).isEmpty()


# -- set join ----------------------------------------------------------------------------

def plain_groups(rows, percent):
    sets = []
    for _, text, _, _ in rows:
        words = words_of(lower(text))
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    root = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            a, b = root[i], root[j]
            root = [a if r == b else r for r in root]
    least = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in root}
    return sorted(((i, len(s), least[r]) for (i, *_), s, r in zip(rows, sets, root, strict=True)), key=repr)


@pytest.mark.parametrize("percent", [60, 80, 95])
def test_groups_equal_comparing_all_pairs(spark, percent):
    rows = [(i, t, None, None) for i, t in enumerate(made_texts(percent, 400))]
    rows += [(900, None, None, None), (901, " \n", None, None), (902, "Alone", None, None), (903, "aLONE ", None, None), (None, rows[0][1], None, None), rows[5], rows[5]]
    got = set_join.similar_set_groups(frame(spark, rows), percent)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == plain_groups(rows, percent)


def test_a_chain_of_edits_is_one_group(spark):
    """Neighbours are similar, most pairs are not, and all share much of one text."""
    words = [f"c{i}" for i in range(300)]
    rows = []
    for i in range(60):
        words[(i * 5) % 300] = f"new{i}"
        rows.append((i, " ".join(words), None, None))
    random.Random(1).shuffle(rows)
    got = sorted((tuple(r) for r in set_join.similar_set_groups(frame(spark, rows)).collect()), key=repr)
    assert got == plain_groups(rows, 80) and {r[2] for r in got} == {0}


def test_no_documents_have_no_groups(spark):
    assert set_join.similar_set_groups(frame(spark, [])).isEmpty()


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_similar_sets_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    for size in [1, 2, 3, 5, 9, 17, 40, 60, 130, 700] * 20:
        pool = rng.integers(0, 1 << 64, 3 * size + 3, dtype=np.uint64)
        both = rng.integers(0, size + 1)
        left, right = pool[:size], np.concatenate([pool[:both], pool[size:size + rng.integers(0, size // 2 + 2)]])
        # As different as the threshold allows, or a little less.
        while len(right) and 100 * both < percent * (size + len(right) - both):
            if len(right) > both:
                right = right[:-1]
            else:
                both += 1
                right = pool[:both]
        if len(right):
            shared = np.intersect1d(set_join.set_signatures(np.unique(left), percent), set_join.set_signatures(np.unique(right), percent))
            assert len(shared), (size, len(right), both)
