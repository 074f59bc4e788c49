"""Phrase mining against counts of every run of words."""

import random
import re
import string
from collections import Counter, defaultdict

import pytest

from tidewater.llm import collocations
from tests.llm.odd_rows import documents

SMALL = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def mined(rows, longest, least, top, covered):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(SMALL)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(zip(*[words[i:] for i in range(k)]))
    found = []
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= covered * count[p[i:j]]}
        ranked = []
        for p, a in phrases.items():
            if p not in inside:
                score, k = min((10 ** 6 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(found)


def chatter(n, seed=2):
    """Made-up texts of few words, so that phrases repeat, with all kinds of breaks."""
    rng = random.Random(seed)
    words, gaps = ["New", "york", "is", "ÄB", "à", "x", "漢字", "the"], [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", " ! "]
    return [(i, "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, 40))),
             rng.choice(["en", "en", "de", None, "und"]), "a") for i in range(n)]


@pytest.mark.parametrize("longest,least,top,covered", [(3, 10, 2000, 50), (4, 3, 20, 80), (2, 1, 5, 50)])
def test_phrases_equal_counts_of_every_run(spark, longest, least, top, covered):
    docs = documents(spark, chatter(300)).repartition(3)
    got = collocations.collocations(docs, longest, least, top, covered).collect()
    assert sorted(map(tuple, got)) == mined(chatter(300), longest, least, top, covered)


def test_odd_and_empty_tables(spark):
    docs = documents(spark)
    rows = [(r.doc_id, r.text, r.lang, r.source) for r in docs.collect()]
    assert sorted(map(tuple, collocations.collocations(docs).collect())) == mined(rows, 3, 10, 2000, 50)
    assert collocations.collocations(docs.limit(0)).collect() == []


def test_small_chunks_and_a_full_filter_change_nothing(spark, monkeypatch):
    rows = chatter(200, seed=3)
    monkeypatch.setattr(collocations, "CHUNK_WORDS", 50)
    monkeypatch.setattr(collocations, "FILTER_BITS", 64)
    got = collocations.collocations(documents(spark, rows), 3, 5).collect()
    assert sorted(map(tuple, got)) == mined(rows, 3, 5, 2000, 50)
