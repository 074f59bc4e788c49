import math
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.odd_rows import ROWS, TEXTS, documents
from tidewater.llm import language, maxent_lm, quality_ranker, quality_trees, statistics, words


def fold(doc_id, parts=5):
    return zlib.crc32(str(doc_id).encode()) % parts if doc_id is not None else 0


def mixed_documents(spark, size=400, seed=6):
    """Sentences of three languages in random word order; every fourth one is turned into junk."""
    rng = np.random.default_rng(seed)
    rows, labels = [], []
    for i in range(size):
        kind = i % 3
        own = rng.permutation(TEXTS[kind].split() * 3)[:rng.integers(12, 36)].tolist()
        if i % 4 == 0:
            own = [w + "###" for w in own] if i % 8 else [own[0]] * len(own)
        rows.append((i, " ".join(own), ["en", "de", "es"][kind], "s"))
        labels.append((i, int(i % 4 != 0)))
    return rows, labels


def test_repeated_words_match_a_count_of_windows():
    rng = np.random.default_rng(0)
    for values, size in [(1, 0), (1, 4), (1, 5), (1, 9), (2, 60), (3, 400), (9000, 9000)]:
        text = [b"%d" % v for v in rng.integers(0, values, size)]
        runs = Counter(tuple(text[i:i + 5]) for i in range(len(text) - 4))
        covered = {j for i in range(len(text) - 4) if runs[tuple(text[i:i + 5])] > 1 for j in range(i, i + 5)}
        assert statistics.repeated_words(text) == len(covered)


def test_counts_of_a_text():
    text = "Añb <c>\n \nAñb <c>\n| x\x0by\n".encode()
    counts, _ = statistics.text_statistics(text)
    assert dict(zip(statistics.COUNTS, counts)) == {
        "n_words": 7, "word_chars": 15, "n_symbols": 5, "n_dup_lines": 1, "n_repeat_words": 0}
    assert statistics.text_statistics(b" \n")[0] == [0] * 5


def test_ranker_on_held_out_documents(spark):
    rows, labels = mixed_documents(spark)
    truth = dict(labels)
    marks = spark.createDataFrame(labels, "doc_id bigint, quality int")
    docs = documents(spark, [*rows, *ROWS[5:6]])
    scored = quality_ranker.quality_scores(docs.filter("doc_id <> 4 or text is null"), marks).collect()
    held = [r for r in scored if r.held_out and r.doc_id in truth]
    assert held and all(r.held_out == (fold(r.doc_id) == 0) for r in scored)
    assert np.mean([r.predicted == truth[r.doc_id] for r in held]) > 0.95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scored)
    kept = quality_ranker.passing(docs, marks)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= {r.doc_id for r in scored if r.predicted and r.doc_id != 4}


def test_ranker_learns_from_words_alone(spark):
    """Made-up texts of equal form: the better ones only speak of other things."""
    rng = np.random.default_rng(9)
    topics = [[f"{a}{b}" for a in "bdfgklmn" for b in ends] for ends in (("aral", "elom"), ("irun", "otek"))]
    rows = [(i, " ".join(rng.choice(topics[i % 2], 6).tolist() + rng.choice(topics[0] + topics[1], 20).tolist()), "en", "s")
            for i in range(600)]
    marks = spark.createDataFrame([(i, i % 2) for i, *_ in rows], "doc_id bigint, quality int")
    held = [r for r in quality_ranker.quality_scores(documents(spark, rows), marks).collect() if r.held_out]
    good, poor = ([r.score for r in held if r.doc_id % 2 == k] for k in (1, 0))
    assert np.mean([g > p for g in good for p in poor]) > 0.9


def test_ranker_learns_from_every_label(spark):
    """However few documents are fitted at a time, scales, weights and threshold come from all of them."""
    rows, labels = mixed_documents(spark)
    marks = spark.createDataFrame(labels, "doc_id bigint, quality int")
    measures = quality_ranker.measured(documents(spark, rows))
    learned = [i for i, _ in labels if fold(i) != 0]
    found = measures.toArrow()
    x = dict(zip(found.column("doc_id").to_pylist(), quality_ranker.matrix(found.column("measures"))))
    ranker = quality_ranker.learned_ranker(measures, marks, 0.3, 50)
    assert np.allclose(ranker.center, np.mean([x[i] for i in learned], axis=0), atol=1e-5)
    good = [ranker.strength(x[i]) for i, quality in labels if quality and i in learned]
    assert ranker.threshold <= min(good) + 1e-3
    scored = quality_ranker.quality_scores(documents(spark, rows), marks, per_fit=50).filter("held_out").collect()
    assert np.mean([r.predicted == dict(labels)[r.doc_id] for r in scored]) > 0.95


def test_quality_without_labels(spark):
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    assert all(r.predicted == 1 for r in quality_ranker.quality_scores(documents(spark), none).collect())
    judged = quality_trees.judged(documents(spark), none).collect()
    assert len(judged) == len(ROWS) and all(r.kept != r.base_failed for r in judged)
    assert quality_ranker.quality_scores(documents(spark, []), none).collect() == []
    assert quality_trees.judged(documents(spark, []), none).collect() == []


def test_trees_on_documents(spark):
    rows, labels = mixed_documents(spark)
    judged = quality_trees.judged(documents(spark, rows), spark.createDataFrame(labels, "doc_id bigint, quality int"))
    truth = dict(labels)
    rows = judged.filter("not base_failed").collect()
    assert np.mean([r.kept == truth[r.doc_id] for r in rows]) > 0.95


def test_trees_are_monotone_and_learn():
    rng = np.random.default_rng(1)
    x = rng.random((3000, 4))
    y = ((x[:, 0] + 0.5 * np.sin(6 * x[:, 1]) + 0.1 * rng.normal(size=3000)) < 0.7).astype(int)
    trees = quality_trees.fit_trees(x[:2000], y[:2000], falling=[0])
    assert ((trees.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.9
    more = x.copy()
    more[:, 0] += rng.random(3000)
    assert (trees.score(more) <= trees.score(x) + 1e-12).all()


def test_languages_on_held_out_documents(spark):
    rows, _ = mixed_documents(spark)
    truth = {i: lang for i, _, lang, _ in rows}
    found = language.languages_of(documents(spark, rows)).collect()
    held = [r for r in found if r.held_out]
    assert held and np.mean([r.lang_pred == truth[r.doc_id] for r in held]) > 0.95


def test_language_of_odd_texts(spark):
    found = language.languages_of(documents(spark)).collect()
    assert len(found) == len(ROWS)
    for r in found:
        if r.doc_id in (4, 5, 6, 8):  # null, empty, blank, no letter
            assert (r.lang_pred, r.score) == ("und", 0)
        elif r.doc_id in (9, 10, 11):
            assert r.lang_pred in ("en", "de", "es", "fr")
    unlabelled = documents(spark).withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in language.languages_of(unlabelled).collect()} == {"und"}
    assert language.languages_of(documents(spark, [])).collect() == []


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def check_base_scores(found, rows):
    counts = Counter(w for i, text, *_ in rows if fold(i) != 1 for w in tokens(text))
    total, kinds = sum(counts.values()), len(counts)
    expected = Counter((i, len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), total, round(sum(
        math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in tokens(t)), 4)) for i, t, *_ in rows)
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found) == expected


def test_language_model_scores(spark):
    rows, _ = mixed_documents(spark, 900)
    found = maxent_lm.text_scores(documents(spark, rows), frequent=10).collect()
    check_base_scores(found, rows)
    held = [r for r in found if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_language_model_on_odd_rows(spark):
    check_base_scores(maxent_lm.text_scores(documents(spark)).collect(), ROWS)
    assert maxent_lm.text_scores(documents(spark, [])).collect() == []
    alone = next(i for i in range(99) if fold(i) == 1)  # nothing to learn from
    (row,) = maxent_lm.text_scores(documents(spark, [(alone, "a b", None, None)])).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and row.score <= 0


def test_long_texts_give_the_same_tokens_in_parts(monkeypatch):
    text = " ".join(f"w{i % 17}x{i % 5}" for i in range(3000)).encode()
    whole = [g.contexts() for g in maxent_lm.token_groups([text, b"a b"])]
    monkeypatch.setattr(maxent_lm, "slabs", lambda t: words.slabs(t, 400))
    parts = [g.contexts() for g in maxent_lm.token_groups([text, b"a b"])]
    for a, b in zip(zip(*whole), zip(*parts)):
        assert np.array_equal(np.concatenate(a, axis=-1), np.concatenate(b, axis=-1))



def test_language_model_tells_every_word_pair_apart(spark):
    rng = np.random.default_rng(3)
    follower = rng.permutation(6000)  # more contexts than a small table of hash values can hold
    rows = []
    for i in range(1500):
        firsts = rng.integers(0, 6000, 100)
        rows.append((i, " ".join(f"a{k}q b{follower[k]}q" for k in firsts), None, None))
    found = maxent_lm.text_scores(documents(spark, rows), frequent=3000).collect()
    check_base_scores(found, rows)
    for held_out in (True, False):
        texts = [r for r in found if r.held_out == held_out]
        gain = sum(r.score - r.base_score for r in texts) / sum(r.n_tokens for r in texts)
        assert gain > 0.6  # knowing only which kind of word comes next gives 0.3
    copies = [(i + 5000, text, None, None) for i, text, _, _ in rows[:50]]
    scores = {r.doc_id: r.score for r in maxent_lm.text_scores(documents(spark, rows + copies)).collect()}
    assert all(np.isclose(scores[i], scores[i + 5000], rtol=1e-5) for i in range(50))  # in training or not
    again = maxent_lm.text_scores(documents(spark, rows), frequent=10).collect()
    assert np.allclose(sorted(r.score for r in again), sorted(r.score for r in found), rtol=1e-5)
