import os
from collections import defaultdict

import pytest

from tests.llm.odd_rows import ROWS, documents
from tidewater.llm import mixing, url_filter
from tidewater.llm.store import saved


def shared_out(sizes, weights, share=1.5, most=2.0):
    """Targets by handing out the excess again and again until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, total = set(), share * sum(sizes.values())
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        level = rest / max(sum(weight[s] for s in order if s not in full), 1e-9)
        over = {s for s in order if s not in full and level * weight[s] > most * sizes[s] + 1e-9}
        if not over:
            return {s: most * sizes[s] if s in full else level * weight[s] for s in order}
        full |= over


@pytest.mark.parametrize("rows", [
    ROWS,
    [(i, "w " * (i * 37 % 90), None, None if i % 11 == 0 else f"s{i % 7 if i % 3 else 0}") for i in range(3000)],
], ids=["odd", "many"])
def test_mix_meets_its_targets(spark, rows):
    docs = documents(spark, rows)
    found = mixing.mixed_copies(docs, [3, 1, 2]).select(
        "doc.doc_id", "doc.source", "size", "source_size", "target", "copies").collect()
    sizes = defaultdict(int)
    for _, text, _, source in rows:
        sizes[source] += len((text or "").encode().split())
    targets = shared_out(sizes, [3, 1, 2])
    taken, largest = defaultdict(int), defaultdict(int)
    assert len(found) == len(rows)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r["size"]
        largest[r.source] = max(largest[r.source], r["size"])
    for source, words in taken.items():
        assert abs(words - targets[source]) <= max(1.2 * largest[source], 0.02 * targets[source])
    mixed = mixing.mix(docs, [3, 1, 2])
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in found)


def test_mix_of_nothing(spark):
    assert mixing.mix(documents(spark, []), [3, 1, 2]).collect() == []
    blank = mixing.mixed_copies(documents(spark, [(1, None, None, "a"), (2, "", None, "b")]), [1]).collect()
    assert [(r.target, r.copies) for r in blank] == [(0, 0), (0, 0)]


RULES = [("com", "/", "allow"), ("bad.com", "/x/", "block"), ("ok.bad.com", "/x/", "allow"), ("org", "/old/", "block")]


def pages(spark, urls):
    return spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id bigint, url string, shape string")


def test_rules_hosts_and_paths(spark):
    cases = {
        "http://WWW.Bad.com/x/1?y#z": ("www.bad.com", "/x/1", "bad.com/x/", "block"),
        "http://ok.bad.com/x/1": ("ok.bad.com", "/x/1", "ok.bad.com/x/", "allow"),
        "http://notbad.com/x/1": ("notbad.com", "/x/1", "com/", "allow"),
        "http://bad.com": ("bad.com", "", None, "allow"),
        "http://bad.com?u=http://a.org/old/": ("bad.com", "", None, "allow"),
        "no scheme/x": ("", "", None, "allow"),
        "://com/": ("com", "/", "com/", "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    found = {r.page_id: r for r in url_filter.judged_urls(pages(spark, [*cases, *cases]), RULES).collect()}
    assert len(found) == 2 * len(cases)
    for i, expected in enumerate([*cases.values(), *cases.values()]):
        assert (found[i].host, found[i].path, found[i].rule, found[i].verdict) == expected


def test_templates_generalise_and_carry_verdicts(spark):
    rules = [("shop.org", f"/promo/offer-{a}", "block") for a in "abcdefgh"] + [("shop.org", "/guide/", "allow")]
    urls = [f"http://shop.org/promo/offer-{a}/{i}" for a in "abcdefghxyz" for i in range(2 if a < "i" else 1)]
    urls += [f"http://shop.org/guide/{i}" for i in range(20)] + [f"http://other.org/promo/offer-{a}" for a in "xyz"]
    found = url_filter.judged_urls(pages(spark, urls), rules).collect()
    assert {r.template for r in found if r.path.startswith("/promo/offer-x/")} == {"/promo/*/*"}
    unruled = {(r.host, r.path.split("/")[1]): r.verdict for r in found if r.rule is None}
    assert unruled == {("shop.org", "promo"): "block", ("other.org", "promo"): "allow"}
    assert url_filter.judged_urls(pages(spark, []), RULES).collect() == []


@pytest.mark.parametrize("times", [1, 3])
def test_verdicts_do_not_depend_on_the_number_of_pages(spark, times):
    rules = [("net", "/es/", "block"), ("net", "/fr/", "block"), ("shop.org", "/guide/", "allow")]
    rules += [("shop.org", f"/promo/offer-{a}", "block") for a in "abcdefgh"]
    paths = [f"a.net/{s}/" for s in ["es", "fr"] * 8 + [f"topic-{chr(97 + i % 23)}" for i in range(24)]]
    paths += [f"shop.org/promo/offer-{a}/" for a in "aabbccddeeffgghhxyz"] + ["shop.org/guide/"] * 20
    urls = [f"http://{p}{i}" for i, p in enumerate(paths * times)]
    found = url_filter.judged_urls(pages(spark, urls), rules).filter("rule is null").collect()
    assert {(r.host, r.verdict) for r in found} == {("a.net", "allow"), ("shop.org", "block")}


def test_templates_reach_the_end_of_deep_paths(spark):
    urls = [f"http://deep.org/a/b/c/d/{s}/{i}" for s in ("old", "new") for i in range(20)]
    found = url_filter.judged_urls(pages(spark, urls), [("deep.org", "/a/b/c/d/old/", "block")]).collect()
    assert {(r.template, r.verdict) for r in found} == {("/a/b/c/d/old/*", "block"), ("/a/b/c/d/new/*", "allow")}


def test_an_endless_path_needs_no_steps_of_its_own(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(url_filter, "saved", lambda df, name: steps.append(name) or saved(df, name))
    urls = [f"http://trap.org/old/{i}-x" for i in range(20)] + [f"http://trap.org/new/n{chr(97 + i)}" for i in range(20)]
    found, counts = [], []
    for more in ([], ["http://trap.org/old" + "/next" * 500, "http://trap.org" + "/a/b" * 2000]):
        steps.clear()
        judged = url_filter.judged_urls(pages(spark, urls + more), [("trap.org", "/old/", "block")]).collect()
        found.append({(r.template, r.verdict) for r in judged})
        counts.append(len(steps))
    assert counts[0] == counts[1]
    assert found[0] < found[1] and ("/a/b" * 2000, "allow") in found[1]


def test_rejected_templates_take_everything_in_them(spark):
    rules = [("some.org", "/ads/red/", "block"), ("some.org", "/ads/blue/", "block")]
    urls = [f"http://some.org/{s}/{i}" for s, n in (("ads/red", 20), ("ads/blue", 20), ("ads/green", 2), ("news", 60))
            for i in range(n)]
    found = url_filter.judged_urls(pages(spark, urls), rules).filter("rule is null").collect()
    assert {(r.template, r.verdict) for r in found} == {("/ads/green/*", "block"), ("/news/*", "allow")}


def test_pipeline_keeps_good_distinct_documents(spark, tmp_path):
    import corpus_pipeline

    good = [(i, f"Item {i} of the catalogue was seen near the old river by visitor {i * 7}, who wrote it down. " +
             " ".join(f"n{i * 31 + k}" for k in range(40)), "en", f"s{i % 3}") for i in range(20, 80)]
    junk = [(100 + i, "buy### now### " * 20 + str(i), "en", "s0") for i in range(30)]
    copies = [(200 + i, good[i][1], "en", "s1") for i in range(10)]
    folder = str(tmp_path)
    documents(spark, [*good, *junk, *copies, *ROWS]).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(r[0], int(r[0] < 100)) for r in [*good, *junk]], "doc_id bigint, quality int").write.parquet(
        f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, folder)
        if k < len(corpus_pipeline.STAGES) - 1:
            assert result.columns == docs.columns
        result.write.parquet(f"{folder}/stage{k}")
        docs = spark.read.parquet(f"{folder}/stage{k}")
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert {i for i, *_ in good} <= left[0] and not {i for i, *_ in junk} & left[0]
    assert {i for i, *_ in good[10:]} | {i for i, *_ in copies} <= left[1] and not {i for i, *_ in good[:10]} & left[1]
    assert left[3] <= left[2] <= left[1] and left[4] == left[3]
    assert all(r.n_tokens == len(r.ids) for r in docs.collect())
    assert os.path.exists(f"{folder}/stage4")
