import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.odd_rows import ROWS, documents
from tidewater.llm import bpe, token_counts


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(ranks):
    import tiktoken

    with open(ranks, "rb") as file:
        own = bpe.load(file.read())
    return own, tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=own.ranks, special_tokens={})


def made_up_texts():
    rng = random.Random(3)
    return ["", " ", "\n\n  a", "a" * 5000, "ab" * 700 + " x", "\x00\x00ab", "é̀漢字🙂 x  \t\n y's I'll", "   " * 400 + "z",
            *("".join(rng.choices("thearnionst  .,\n'1\x00é", k=rng.randrange(1, 900))) for _ in range(60)),
            *("".join(rng.choices("thearnionst", k=rng.randrange(1, 700))) for _ in range(60))]


def test_ids_equal_those_of_tiktoken(reference):
    own, library = reference
    texts = made_up_texts()
    ids = [np.concatenate([np.array([], dtype=int), *(part for j, part in own.encode_all(texts) if j == i)]).tolist()
           for i in range(len(texts))]
    assert ids == [library.encode_ordinary(text) for text in texts]
    assert [own.decode(own.encode(text)) for text in texts] == [text.encode() for text in texts]


def test_parts_of_a_text_encode_as_the_whole(reference, monkeypatch):
    own, library = reference
    texts = made_up_texts()
    monkeypatch.setattr(bpe.text_slabs, "__defaults__", (50,))
    assert [own.encode(text).tolist() for text in texts] == [library.encode_ordinary(text) for text in texts]


def test_encoded_documents(spark, ranks, reference):
    _, library = reference
    docs = documents(spark)
    expected = []
    for doc_id, text, *_ in ROWS:
        ids = library.encode_ordinary(text or "")
        expected.append((doc_id, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                         hashlib.sha256((text or "").encode()).hexdigest()))
    assert Counter(map(tuple, bpe.encoding_digests(docs, ranks).collect())) == Counter(expected)
    whole = bpe.encoded(docs, ranks).collect()
    assert Counter((r.doc_id, len(r.ids), bytes(r.decoded)) for r in whole) == Counter(
        (doc_id, n, (text or "").encode()) for (doc_id, text, *_), (_, n, *_) in zip(ROWS, expected))
    assert bpe.encoding_digests(documents(spark, []), ranks).collect() == []


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library(spark, tmp_path, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [text or "" for _, text, *_ in ROWS] + ["a <|endoftext|> b"]
    if name.endswith(".model"):
        import sentencepiece

        counts = [len(x) for x in sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)]
    else:
        from tokenizers import Tokenizer

        counts = [len(x) for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    docs = documents(spark, [*ROWS, (99, texts[-1], None, None)])
    cache = f"{tmp_path}/counts"
    expected = Counter((i, len(t.encode()), n) for (i, *_), t, n in zip([*ROWS, (99,)], texts, counts))
    for _ in range(2):
        assert Counter(map(tuple, token_counts.token_counts(docs, path, cache).collect())) == expected
        # Every text is encoded once, however often it occurs or is asked for.
        assert spark.read.parquet(cache).count() == len(set(texts))
    assert token_counts.token_counts(documents(spark, []), path, cache).collect() == []


def test_jobs_that_share_a_cache_do_not_repeat_rows(spark, tmp_path):
    path, cache = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), str(tmp_path / "cache")
    once = token_counts.token_counts(documents(spark), path, cache).collect()
    spark.read.parquet(cache).write.parquet(str(tmp_path / "other"))
    spark.read.parquet(str(tmp_path / "other")).write.mode("append").parquet(cache)  # as a second job would leave it
    again = token_counts.token_counts(documents(spark), path, cache).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, once))
