"""Language-model scores from a maximum-entropy model.

Every pair of neighbouring words in the training text is a feature with a weight of its own, so the
model grows with the text. The weights solve the maximum-entropy conditions in closed form: after the word ``c``,
the word ``w`` has the probability ``(n(c, w) + PRIOR * p(w)) / (n(c) + PRIOR)``, where ``n`` are counts and ``p`` is
a smaller model for what the pairs leave open. All texts are scored by the same model, so equal texts have equal scores.

The smaller model multiplies the probability of a word's class in this context by that of the word in its
class. Classes come from a word's last letters. A softmax over the classes adds up weights of
hashed context features: the word before and, skipping it, the classes of the two
words before that. Within a class, words have their smoothed relative
frequency over all training text.

Training: every task runs gradient steps over its own documents, and the weights are averaged feature by
feature, each task counting by how often it saw the feature. Scoring: tokens are dealt out by their word pair, or by their
word if it is not frequent, and counted where they meet. Pairs of the most frequent words are counted in training
instead, so no pair fills a task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.samples import fold
from tidewater.llm.store import saved
from tidewater.llm.words import SLAB, as_bytes, slabs, small_batches
from tidewater.session import ship_package

CLASSES = 64
HASHED = 4096  # hash values of the word before
SKIPPED = CLASSES ** 2  # class pairs of the two words before that one
FEATURES = HASHED + SKIPPED
REACH = 3  # words of context
BATCH = 1024  # tokens of a gradient step
BLOCKS = 64  # parts in which weights are sent and averaged
TOP = 1024  # most frequent words, whose pairs are counted in training
PRIOR = 300.0  # weight of the smaller model, in tokens
DEALT = 4_000_000  # tokens that a task counts pairs of
LOW = np.uint64(20)  # low bits of a dealt pair, which hold a log probability; the others are from its hash value
STEPS = 1 << 15  # steps of a log10 probability in those bits
END = b""  # the token after the last word; no word is empty


def word_classes(words: list[bytes]) -> np.ndarray:
    """A class for each word, from its last three bytes."""
    text = np.frombuffer(b"\0\0\0" + b"\0\0\0".join(words), dtype=np.uint8)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 3)
    mixed = np.zeros(len(words), dtype=np.uint32)
    for back in (1, 2, 3):  # shorter words are filled up with zeros
        last = text[ends - back].astype(np.uint32)
        if back > 1:
            last[gone] = 0
        gone = last == 0
        mixed = (mixed ^ last) * np.uint32(0x9E3779B1)
    return (mixed >> np.uint32(26)).astype(np.int64)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hash values, the same in every process."""
    values = np.empty(len(words), dtype=object)
    values[:] = words
    return pd.util.hash_array(values, categorize=False)


@dataclass
class Tokens:
    """Tokens of several texts, one after the other."""

    words: list[bytes]
    text: np.ndarray  # number of each token's text
    scored: np.ndarray  # false for words that only give context to the next part of a long text
    place: np.ndarray  # words before this one in its text, at most as far as context reaches

    def before(self, values: np.ndarray, steps: int, start: int = 0) -> np.ndarray:
        """The value ``steps`` tokens earlier in the same text, or ``start``."""
        shifted = np.full_like(values, start)
        shifted[steps:] = values[:-steps]
        shifted[self.place < steps] = start
        return shifted

    def contexts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Two feature numbers, the class, and the hash values of word and word pair of every scored token."""
        word = word_hashes(self.words)
        kind = word_classes(self.words)
        hashed = (word % np.uint64(HASHED - 1)).astype(np.int64) + 1
        features = np.stack([self.before(hashed, 1),
                             HASHED + self.before(kind, 2) * CLASSES + self.before(kind, 3)])
        pair = (self.before(word, 1) ^ (word >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + word
        pair = (pair ^ (pair >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return features[:, self.scored], kind[self.scored], np.stack([word, pair])[:, self.scored]

    def places(self, known: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
        """Number in ``known`` of every scored token and of the one before it, -1 if it has none.

        Before the first token of a text stands the end of another.
        """
        own = np.fromiter((known.get(w, -1) for w in self.words), dtype=np.int64, count=len(self.words))
        return own[self.scored], self.before(own, 1, known.get(END, -1))[self.scored]


def token_groups(texts: list[bytes]) -> Iterator[Tokens]:
    """The tokens of ``texts``, A-Z lower-cased, in groups of bounded size; a long text spans several."""
    words: list[bytes] = []
    text, fresh, first = [], [], []
    held = 0

    def group() -> Tokens:
        sizes = np.array([a + b for a, b in fresh])
        step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return Tokens(words, np.repeat(text, sizes), step >= np.repeat([a for a, _ in fresh], sizes),
                      step + np.repeat([0 if f else REACH for f in first], sizes))

    for i, whole in enumerate(texts):
        context: list[bytes] = []
        parts = list(slabs(whole))
        for k, part in enumerate(parts):
            own = part.lower().split()
            if k == len(parts) - 1:
                own.append(END)
            words += context + own
            text.append(i), fresh.append((len(context), len(own))), first.append(k == 0)
            context = (context + own)[-REACH:]
            held += len(part)
            if held >= SLAB:
                yield group()
                words, text, fresh, first, held = [], [], [], [], 0
    if words:
        yield group()


# ---- word counts

def count_words(docs: DataFrame) -> DataFrame:
    """How often every token occurs in ``docs``: ``word``, ``kind`` (its class) and ``n``."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def out() -> pa.RecordBatch:
            found = [pa.array(list(counts), pa.binary()).cast(pa.string()),
                     pa.array(word_classes(list(counts)).astype(np.int32)), pa.array(list(counts.values()), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(found, ["word", "kind", "n"])

        for part in small_batches(parts):
            for text in as_bytes(part.column("text")):
                for slab in slabs(text):
                    counts.update(slab.lower().split())
                    if len(counts) > 300_000:
                        yield out()
                counts[END] += 1
        if counts:
            yield out()

    return (docs.select("text").mapInArrow(batches, "word string, kind int, n bigint")
            .groupBy("word", "kind").agg(F.sum("n").alias("n")))


def frequent_words(counts: DataFrame, most: int) -> DataFrame:
    """The words of ``counts`` above the least frequency that leaves no more than ``most`` of them.

    A table of about eight frequency steps per doubling gives the limit, so nothing is sorted.
    """
    step = F.floor(F.log2("n") * 8)
    sizes = sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True)
    kept = np.cumsum([size for _, size in sizes]) <= most
    return counts.filter(step >= sizes[int(kept.sum()) - 1][0]) if kept.any() else counts.limit(0)


# ---- the class model

def class_scores(weights: np.ndarray, bias: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Log of all classes' shares, one row per token, before they are scaled to a sum of one."""
    z = weights[features[0]]
    z += weights[features[1]]
    z += bias
    return z


def log_likelihood(weights: np.ndarray, bias: np.ndarray, features: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """Log probability of each token's class, a batch at a time."""
    found = np.empty(len(kind))
    for at in range(0, len(kind), BATCH):
        z = class_scores(weights, bias, features[:, at:at + BATCH])
        own = z[np.arange(len(z)), kind[at:at + BATCH]]
        found[at:at + BATCH] = own - np.log(np.exp(z, out=z).sum(axis=1))
    return found


def gradient_step(weights: np.ndarray, seen: np.ndarray, bias: np.ndarray, features: np.ndarray, kind: np.ndarray,
                  rate: float, damping: float) -> None:
    """Move the weights of all features in a batch against the gradient of its log loss.

    A feature moves by its mean gradient, less if the batch or the past has few examples of it.
    """
    error = class_scores(weights, bias, features)
    np.exp(error, out=error)
    error /= error.sum(axis=1, keepdims=True)
    error[np.arange(len(kind)), kind] -= 1
    for column in features:
        order = np.argsort(column, kind="stable")
        ordered = column[order]
        starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
        counts = np.diff(np.r_[starts, len(ordered)]).astype(np.float32)
        rows = ordered[starts]
        seen[rows] += counts
        weights[rows] -= np.add.reduceat(error[order], starts, axis=0) * (
            rate / np.sqrt((counts + damping) * (seen[rows] + damping)))[:, None]


def train(docs: DataFrame, bias: np.ndarray, top: dict[bytes, int], rate: float = 2.0,
          damping: float = 8.0) -> tuple[np.ndarray, np.ndarray]:
    """Weights of all class features, and counts of the pairs of ``top`` words, from one pass over ``docs``."""
    block_rows = FEATURES // BLOCKS

    def learn(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, seen = np.zeros((FEATURES, CLASSES), dtype=np.float32), np.zeros(FEATURES, dtype=np.float32)
        pairs = np.zeros(TOP * TOP, dtype=np.int64)
        for part in small_batches(parts):
            for tokens in token_groups(as_bytes(part.column("text"))):
                features, kind, _ = tokens.contexts()
                own, last = tokens.places(top)
                pairs += np.bincount((last * TOP + own)[(last >= 0) & (own >= 0)], minlength=TOP * TOP)
                for at in range(0, len(kind), BATCH):
                    gradient_step(weights, seen, bias, features[:, at:at + BATCH], kind[at:at + BATCH], rate, damping)
        if seen.any():
            yield send(weights * seen[:, None], seen, pairs)

    def send(*sums: np.ndarray, blocks=range(BLOCKS)) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(blocks), pa.int32()),
             *(pa.array([x.tobytes() for x in s.reshape(len(blocks), -1)], pa.binary()) for s in sums)],
            ["block", "total", "seen", "pairs"])

    def add_up(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list[np.ndarray]] = {}
        for part in parts:
            for block, *values in zip(*(column.to_pylist() for column in part.columns)):
                arrays = [np.frombuffer(v, dtype=t) for v, t in zip(values, (np.float32, np.float32, np.int64))]
                sums[block] = [a + b for a, b in zip(sums[block], arrays)] if block in sums else arrays
        if sums:
            yield send(*(np.stack(s) for s in zip(*sums.values())), blocks=list(sums))

    schema = "block int, total binary, seen binary, pairs binary"
    blocks = docs.select("text").mapInArrow(learn, schema).repartition("block").mapInArrow(add_up, schema).collect()
    weights = np.zeros((BLOCKS, block_rows, CLASSES), dtype=np.float32)
    counts = np.zeros((BLOCKS, TOP * TOP // BLOCKS), dtype=np.int64)
    for block, total, seen, pairs in blocks:
        share = np.maximum(np.frombuffer(seen, dtype=np.float32), 1)[:, None]
        weights[block] = np.frombuffer(total, dtype=np.float32).reshape(block_rows, CLASSES) / share
        counts[block] = np.frombuffer(pairs, dtype=np.int64)
    return weights.reshape(FEATURES, CLASSES), counts.reshape(TOP, TOP)


# ---- scoring

def learned_like(keys: np.ndarray, learned: np.ndarray) -> np.ndarray:
    """For every token, how many learned ones have the same key."""
    if not len(keys):
        return np.zeros(0, dtype=np.int64)
    order = np.argsort(keys)
    ordered = keys[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    found = np.empty(len(keys), dtype=np.int64)
    found[order] = np.repeat(np.add.reduceat(learned[order], starts, dtype=np.int64), np.diff(np.r_[starts, len(keys)]))
    return found


def pair_scores(pairs: np.ndarray, smaller: np.ndarray) -> np.ndarray:
    """Log10 of what the pair counts and the ``smaller`` model (log10 too) give a token, before division by its context."""
    return np.log10(pairs + PRIOR * 10.0 ** smaller)


def packed(pairs: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hash values of pairs and log10 probabilities from -31 to 1 in one number each."""
    return (pairs << LOW) | np.clip((1 - values) * STEPS + 0.5, 0, (1 << int(LOW)) - 1).astype(np.uint64)


def unpacked(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return numbers >> LOW, 1 - (numbers & np.uint64((1 << int(LOW)) - 1)) / STEPS


def count_dealt(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Score the tokens that met in this task; sums of whole texts pass through."""
    schema = pa.schema([("batch", pa.int64()), ("ids", pa.list_(pa.int64())), ("text", pa.binary()),
                        ("sums", pa.binary()), ("score", pa.binary())])
    batches, texts, pairs, words = [], [], [], []
    for part in parts:
        whole = part.filter(part.column("ids").is_valid())
        if len(whole):
            yield pa.RecordBatch.from_arrays(
                [*(whole.column(n) for n in schema.names[:-1]), pa.nulls(len(whole), pa.binary())], schema=schema)
        dealt = part.filter(part.column("ids").is_null())
        batches += dealt.column("batch").to_pylist()
        for found, name, kind in ((texts, "text", np.uint32), (pairs, "pair", np.uint64), (words, "word", np.uint64)):
            found += [np.frombuffer(x, dtype=kind) for x in dealt.column(name).to_pylist()]
    if not batches:
        return
    ends = np.cumsum([len(t) for t in texts])
    # The first tokens of every group are those whose word is not frequent.
    rare = np.concatenate([np.arange(e - len(t), e - len(t) + len(w)) for e, t, w in zip(ends, texts, words)])
    text = np.concatenate(texts)
    learned = (text & 1).astype(np.int64)
    pair, value = unpacked(np.concatenate(pairs))
    n = learned_like(np.concatenate(words), learned[rare])
    sums = np.zeros((3, len(text)))  # known tokens, word frequencies, score
    sums[0, rare], sums[1, rare] = n > 0, np.log10(n + 0.5)
    value += sums[1]
    sums[2] = pair_scores(learned_like(pair, learned), value)
    sums[2, rare] -= np.log10(n + PRIOR)
    for batch, own, end in zip(batches, texts, ends.tolist()):
        places, inverse = np.unique(own >> 1, return_inverse=True)
        added = np.stack([np.bincount(inverse, x) for x in sums[:, end - len(own):end]])
        yield pa.RecordBatch.from_arrays(
            [pa.array([batch]), pa.array([None], pa.list_(pa.int64())), pa.array([places.astype(np.uint32).tobytes()]),
             pa.array([added[:2].tobytes()]), pa.array([added[2].astype(np.float32).tobytes()])], schema=schema)


def add_texts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the sums of every text."""
    ids: dict[int, pa.Array] = {}
    sums: dict[int, np.ndarray] = {}
    early: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for part in parts:
        columns = (part.column(n).to_pylist() for n in ("batch", "text", "sums", "score"))
        for i, (batch, text, found, score) in enumerate(zip(*columns)):
            values = np.frombuffer(found, dtype=np.float64)
            if text is None:
                ids[batch], sums[batch] = part.column("ids")[i].values, values.reshape(4, -1).copy()
            else:
                early.setdefault(batch, []).append(
                    (np.frombuffer(text, dtype=np.uint32), values.reshape(2, -1), np.frombuffer(score, dtype=np.float32)))
            if batch in sums:
                for places, more, scores in early.pop(batch, []):
                    sums[batch][1:3, places] += more
                    sums[batch][3, places] += scores
    for batch, (size, found, words, score) in sums.items():
        yield pa.RecordBatch.from_arrays(
            [ids[batch], pa.array(size.astype(np.int64)), pa.array(found.astype(np.int64)), pa.array(words),
             pa.array(score)], ["doc_id", "n_tokens", "n_known", "words", "score"])


def text_scores(docs: DataFrame, held_out: int = 1, frequent: int = 200_000) -> DataFrame:
    """Log10 probabilities of every text under the model and under word frequencies alone.

    Learns from all documents outside fold ``held_out``. Returns one row per row of ``docs``: ``doc_id``, ``held_out``,
    ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` and ``score``.
    Null, empty and blank texts consist of the end alone. ``frequent`` words are sent to all tasks; it changes
    the speed, not the scores.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    learned = docs.filter(fold() != held_out)
    counts = saved(count_words(learned), "word-counts")
    tallies = np.zeros((2, CLASSES))
    for kind, n, distinct in counts.groupBy("kind").agg(F.sum("n"), F.count("*")).collect():
        tallies[:, kind] = n, distinct
    (tokens, vocabulary), mass = tallies.sum(axis=1), tallies[0] + 0.5 * (tallies[1] + 1)
    bias = np.log(mass / mass.sum()).astype(np.float32)
    common = frequent_words(counts, frequent).select("word", "n").toArrow().sort_by(
        [("n", "descending"), ("word", "ascending")]).combine_chunks()
    top = {w: i for i, w in enumerate(as_bytes(common.column("word").slice(0, TOP).combine_chunks()))}
    shared = spark.sparkContext.broadcast((*train(learned, bias, top), common))
    tasks = max(int(tokens * 1.25) // DEALT + 1, spark.sparkContext.defaultParallelism)

    def deal(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, top_pairs, table = shared.value
        known = {w: i for i, w in enumerate(as_bytes(table.column("word").combine_chunks()))}
        times = np.r_[table.column("n").to_numpy(), 0]  # the last one is for words that are not frequent
        inside = np.log10(mass)
        batch = TaskContext.get().partitionId() << 32
        for part in small_batches(parts):
            texts = as_bytes(part.column("text"))
            in_training = part.column("learned").to_numpy(zero_copy_only=False).astype(np.int64)
            sums = np.zeros((4, len(texts)))
            for group in token_groups(texts):
                features, kind, (word, pair) = group.contexts()
                own, last = group.places(known)
                text, rare, n = group.text[group.scored], own < 0, times[own]
                mine = in_training[text]
                value = log_likelihood(weights, bias, features, kind) / np.log(10) - inside[kind]
                frequency = np.where(rare, 0, np.log10(n + 0.5))
                value += frequency
                score = np.where(rare, 0, -np.log10(n + PRIOR))
                here = (own >= 0) & (own < TOP) & (last >= 0) & (last < TOP)
                score[here] += pair_scores(top_pairs[last[here], own[here]], value[here])
                sums += [np.bincount(text, x, len(texts)) for x in (np.ones(len(text)), ~rare, frequency, score)]
                # All others go where their pair is counted, by task and with rare words first.
                away = np.flatnonzero(~here)
                task = (np.where(rare[away], word[away], pair[away]) >> np.uint64(44)) % np.uint64(tasks)
                key = (task * np.uint64(2) + ~rare[away]).astype(np.min_scalar_type(2 * tasks))
                away = away[np.argsort(key, kind="stable")]
                sizes = np.bincount(key, minlength=2 * tasks).reshape(tasks, 2)
                ends = np.cumsum(sizes.sum(axis=1))
                columns = [(text * 2 + mine)[away].astype(np.uint32), packed(pair[away], value[away]), word[away]]
                used = np.flatnonzero(sizes.sum(axis=1)).tolist()
                spans = [(ends[t] - sizes[t].sum(), ends[t], ends[t] - sizes[t, 1]) for t in used]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used, pa.int32()), pa.array([batch] * len(used), pa.int64()),
                     pa.array([None] * len(used), pa.list_(pa.int64())),
                     *(pa.array([c[a:b].tobytes() for a, b, _ in spans], pa.binary()) for c in columns[:2]),
                     pa.array([columns[2][a:b].tobytes() for a, _, b in spans], pa.binary()),
                     pa.nulls(len(used), pa.binary())], names)
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch % tasks], pa.int32()), pa.array([batch]),
                 pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                 *[pa.nulls(1, pa.binary())] * 3, pa.array([sums.tobytes()])], names)
            batch += 1

    names = ["task", "batch", "ids", "text", "pair", "word", "sums"]
    dealt = docs.withColumn("learned", fold() != held_out).mapInArrow(
        deal, "task int, batch bigint, ids array<bigint>, text binary, pair binary, word binary, sums binary")
    scored = (dealt.repartitionById(tasks, F.col("task"))
              .mapInArrow(count_dealt, "batch bigint, ids array<bigint>, text binary, sums binary, score binary")
              .repartition("batch")
              .mapInArrow(add_texts, "doc_id bigint, n_tokens bigint, n_known bigint, words double, score double"))
    return scored.select(
        "doc_id", (fold() == held_out).alias("held_out"), "n_tokens", "n_known",
        F.lit(int(tokens)).cast("bigint").alias("train_tokens"),
        (F.col("words") - F.col("n_tokens") * float(np.log10(tokens + 0.5 * (vocabulary + 1)))).alias("base_score"),
        "score")
