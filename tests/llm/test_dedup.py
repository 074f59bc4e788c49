import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import xxhash

from tests.llm.odd_rows import ROWS, documents
from tidewater.llm import exact_dedup, graph, simhash


def sha(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def test_exact_groups_and_kept_rows(spark):
    rows = exact_dedup.new_index(spark).add(documents(spark)).collect()
    groups = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        groups[sha(text)].append(doc_id)
    assert len(rows) == len(ROWS)
    for r in rows:
        ids = groups[r.text_sha256]
        assert r.group_size == len(ids)
        assert r.keep_id == max((i for i in ids if i is not None), default=None)
    kept = Counter(r.text_sha256 for r in rows if r.kept)
    assert kept == Counter(groups.keys())
    assert all(r.doc_id == r.keep_id for r in rows if r.kept)


def test_index_remembers_earlier_batches(spark):
    index = exact_dedup.new_index(spark)
    index.add(documents(spark, [(1, "a", None, None), (2, "b", None, None)]))
    later = {r.doc_id: r for r in exact_dedup.DigestIndex(spark, index.path, index.buckets).add(
        documents(spark, [(9, "a", None, None), (8, "c", None, None)])).collect()}
    assert (later[9].keep_id, later[9].kept) == (1, False)
    assert (later[8].keep_id, later[8].kept) == (8, True)
    assert index.add(documents(spark, [])).collect() == []


def test_a_batch_may_be_added_again(spark):
    index = exact_dedup.new_index(spark)
    index.add(documents(spark, [(1, "known", None, None)]), "first")
    once = index.add(documents(spark), "second").collect()
    again = index.add(documents(spark).repartition(3), "second").collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, once))
    assert any(r.kept for r in again) and index.table().count() == index.table().select("digest").distinct().count()


def test_distinct_texts_keeps_whole_rows(spark):
    docs = documents(spark)
    kept = exact_dedup.distinct_texts(docs)
    assert kept.columns == docs.columns
    assert Counter(sha(r.text) for r in kept.collect()) == Counter({sha(t): 1 for _, t, *_ in ROWS})


def test_components_match_union_find(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(500, i) for i in range(400, 500)]
    links += [(i, i + 1) for i in range(600, 660)] + [(7, 7), (7, 7)]
    parent = {x: x for pair in links for x in pair if pair[0] != pair[1]}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a != b:
            parent[max(find(a), find(b))] = min(find(a), find(b))
    found = graph.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    expected = {x: find(x) for x in parent}
    assert {r.node: r.root for r in found} == {x: r for x, r in expected.items() if x != r}


def slow_fingerprint(text, size=3):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(codes, max_bits=3):
    """Index of the first member of each code's group, by comparing all pairs."""
    group = list(range(len(codes)))
    for i in range(len(codes)):
        for j in range(i):
            if (codes[i] ^ codes[j]).bit_count() <= max_bits and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(8)
    rows = [r[:2] for r in ROWS]
    for template in range(12):
        words = [f"w{rng.randrange(4000)}" for _ in range(250)]
        for copy in range(8):
            changed = list(words)
            for _ in range(copy // 3):
                changed[rng.randrange(250)] = "other"
            rows.append((100 + 10 * template + copy, " ".join(changed)))
    codes = [slow_fingerprint(text) for _, text in rows]
    group = slow_groups(codes)
    least = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    docs = documents(spark, [(*r, None, None) for r in rows])
    found = simhash.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in found) == Counter(
        (i, f"{code:016x}", least[g]) for (i, _), code, g in zip(rows, codes, group))
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group)) < len(rows)
    assert simhash.near_duplicates(documents(spark, [])).collect() == []


def test_fingerprint_of_a_text_read_in_parts(monkeypatch):
    text = " ".join(f"w{i % 91}" for i in range(5000)).encode()
    whole = simhash.fingerprint(text, 3)
    cut = text[:text.index(b" ", 2000)]
    monkeypatch.setattr(simhash, "slabs", lambda t: [cut, text[len(cut):]])
    assert simhash.fingerprint(text, 3) == whole


def test_crowded_nodes_are_divided_without_losing_links():
    rng = np.random.default_rng(2)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)) for _ in range(1500)]
    codes = np.unique(np.array(flips + [0xFFFF0000FFFF0000, 0xFFFF0000FFFF0001], dtype=np.uint64)).view(np.int64)
    rows = [(simhash.signed(mask), int(c)) for mask in simhash.child_masks(0, 3) for c in codes]
    links, rounds = [], 0
    while rows:
        rounds += 1
        rows.sort(key=lambda r: (r[0], r[0] & r[1], r[1]))
        parts = [pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows[i:i + 97])], ["mask", "code"])
                 for i in range(0, len(rows), 97)]
        found = [r for batch in simhash.link_batches(3, 200)(iter(parts)) for r in batch.to_pylist()]
        links += [(r["code"], r["other"]) for r in found if r["mask"] is None]
        rows = [(r["mask"], r["code"]) for r in found if r["mask"] is not None]
    assert rounds > 1
    place = {int(c): i for i, c in enumerate(codes)}
    labels, expected = np.arange(len(codes)), np.arange(len(codes))
    simhash.connect(labels, *(np.array([place[x] for x in side]) for side in zip(*links)))
    for i in range(len(codes)):
        near = np.flatnonzero(np.bitwise_count((codes[i] ^ codes[i + 1:]).view(np.uint64)) <= 3) + i + 1
        simhash.connect(expected, np.full(len(near), i), near)
    assert np.array_equal(labels, expected) and len(set(labels.tolist())) > 1
