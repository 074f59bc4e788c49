"""Words that stand together more often than chance: phrases mined from sorted streams of counts.

Counts of words and word pairs come from one pass over the texts; each longer phrase takes another pass that only looks at
places whose two shorter phrases are frequent themselves (no phrase is more frequent than its parts). A filter of
fixed size tells the tasks which those are. It may let a rare one through, whose exact count then drops it, and
never holds a frequent one back.

The frequent phrases are kept as two sorted streams: in prefix order, by all words but the last ones, and in suffix
order, by the last ones. Merging a stream in lockstep with the counts of shorter phrases gives the count of the left or the
right part at every cut, and of the longest extension, without a hash table of phrases anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.store import saved
from tidewater.llm.words import SLAB, as_bytes, slabs, small_batches
from tidewater.session import ship_package

NO_LANGUAGE = "und"
FILTER_BITS = 1 << 28  # 32 MB in each task
CHUNK_WORDS = 1 << 22  # words that a task counts at a time
COUNTS = "lang string, phrase string, n bigint"
BREAK = b"\xff"  # no byte of UTF-8 text; marks the end of a piece
_CLEAN = bytes(0xFF if c in b".,;:!?\n\x0b\x0c\r" else 0x20 if c == 9 else c + 32 if 65 <= c <= 90 else c
               for c in range(256))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def marked_words(text: bytes) -> list[bytes]:
    """The words of ``text``, A-Z made small, with ``BREAK`` between pieces."""
    return text.translate(_CLEAN).replace(BREAK, b" \xff ").split()


def phrase_hashes(words: list[np.ndarray]) -> np.ndarray:
    """A hash for every phrase, from the hashes of its first words, its second words and so on."""
    phrases = words[0]
    for following in words[1:]:
        phrases = (phrases ^ (phrases >> np.uint64(29))) * _STEP + following
    return phrases ^ (phrases >> np.uint64(32))


def word_hash(lang: str, word: bytes) -> int:
    return xxhash.xxh64_intdigest(word, xxhash.xxh32_intdigest(lang.encode()))


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Phrases:
    """The words of one language that a task has read and not yet counted, as numbers; 0 ends a piece."""

    def __init__(self, lang: str):
        self.lang = lang
        self.numbers = Numbers({BREAK: 0})
        self.places: list[np.ndarray] = []

    def add(self, text: bytes) -> int:
        """Read a whole text, in parts, and return how many words it has."""
        total = 0
        for part in slabs(text):
            words = marked_words(part)
            self.places.append(np.fromiter(map(self.numbers.__getitem__, words), dtype=np.int32, count=len(words)))
            total += len(words)
        self.places.append(np.zeros(1, dtype=np.int32))
        return total

    def rows(self, lengths: list[int], bits: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        """Counts of all phrases of ``lengths`` words, as ``COUNTS``, in prefix order of their words' numbers.

        With ``bits`` only phrases whose first and last words, each without the other end, are in the filter. A
        row with an empty phrase counts all words.
        """
        words = np.concatenate(self.places).astype(np.int64)
        names = pa.array(list(self.numbers), pa.binary())
        if bits is None:
            yield self.batch(pa.array([b""], pa.binary()), np.array([(words > 0).sum()]))
        else:
            hashes = np.array([word_hash(self.lang, w) for w in self.numbers], dtype=np.uint64)[words]
        for length in lengths:
            ends = len(words) - length + 1
            if ends <= 0:
                continue
            inside = words[:ends] > 0
            for step in range(1, length):
                inside &= words[step:step + ends] > 0
            if bits is not None:
                known = in_filter(bits, phrase_hashes([hashes[i:ends + 1 + i] for i in range(length - 1)]))
                inside &= known[:-1] & known[1:]
            at = np.flatnonzero(inside)
            runs, size = words[at], len(names)
            for step in range(1, length):
                if size * len(names) >= 1 << 62:  # renumber so that the numbers of runs stay exact
                    distinct, runs = np.unique(runs, return_inverse=True)
                    size = len(distinct)
                runs = runs * len(names) + words[at + step]
                size *= len(names)
            _, first, counts = np.unique(runs, return_index=True, return_counts=True)
            for part in range(0, len(first), SLAB):
                start = at[first[part:part + SLAB]]
                parts = [names.take(pa.array(words[start + step])) for step in range(length)]
                phrases = pc.binary_join_element_wise(*parts, b" ") if length > 1 else parts[0]
                yield self.batch(phrases, counts[part:part + SLAB])

    def batch(self, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.repeat(self.lang, len(counts)), phrases.cast(pa.string()), pa.array(counts, pa.int64())],
                                          ["lang", "phrase", "n"])


def in_filter(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes % np.uint64(len(bits) * 64)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def phrase_counts(docs: DataFrame, lengths: list[int], least: int, bits: np.ndarray | None = None) -> DataFrame:
    """``lang, phrase, n`` for phrases of ``lengths`` words found ``least`` times or more (see :meth:`Phrases.rows`)."""
    shared = None if bits is None else docs.sparkSession.sparkContext.broadcast(bits)
    chunk = CHUNK_WORDS

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None if shared is None else shared.value
        languages: dict[str, Phrases] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for phrases in languages.values():
                yield from phrases.rows(lengths, known)
            languages.clear()

        held = 0
        for part in small_batches(parts):
            for lang, text in zip(part.column("lang").to_pylist(), as_bytes(part.column("text"))):
                if lang not in languages:
                    languages[lang] = Phrases(lang)
                held += languages[lang].add(text)
            if held >= chunk:
                yield from counted()
                held = 0
        yield from counted()

    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    # Tasks have combined their counts already, so rows go straight to the task that adds them up.
    return (texts.mapInArrow(batches, COUNTS).repartition("lang", "phrase").groupBy("lang", "phrase")
            .agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("phrase") == "")))


def phrase_filter(frequent: DataFrame) -> np.ndarray:
    """A filter that knows the phrases in ``frequent``, all of one length, in ``FILTER_BITS`` bits."""
    size = FILTER_BITS

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            if len(part):
                hashes = np.array([[word_hash(lang, word) for word in phrase.split(b" ")] for lang, phrase in
                                   zip(part.column("lang").to_pylist(), as_bytes(part.column("phrase")))], dtype=np.uint64)
                place = phrase_hashes(list(hashes.T)) % np.uint64(size)
                yield pa.RecordBatch.from_arrays([pa.array((place >> np.uint64(6)).astype(np.int64)),
                                                  pa.array((np.uint64(1) << (place & np.uint64(63))).view(np.int64))],
                                                 ["cell", "bits"])

    cells = (frequent.select("lang", "phrase").mapInArrow(batches, "cell bigint, bits bigint")
             .groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow())
    bits = np.zeros(size >> 6, dtype=np.uint64)
    bits[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy().view(np.uint64)
    return bits


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang, phrase, n, words`` of all phrases up to ``longest`` words that occur ``least`` times or more.

    The row with an empty phrase (``words`` 0) has the number of all words of its language.
    """
    counts = saved(phrase_counts(docs, [1, 2], least), "phrases").withColumn(
        "words", F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " "))))
    shorter = counts.filter("words = 2")
    for length in range(3, longest + 1):
        shorter = saved(phrase_counts(docs, [length], least, phrase_filter(shorter)), "phrases").withColumn(
            "words", F.lit(length))
        counts = counts.unionByName(shorter)
    return counts


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, covered: int = 50) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words per language whose words attract each other most.

    Phrases lie within pieces of text that end at one of ``.,;:!?`` or a line break, with A-Z made small. Columns:
    ``lang``, ``rank`` (from 1), ``phrase`` (words joined by a space), ``a`` (its count), ``l`` and ``r`` (counts of the
    parts left and right of its weakest cut), ``n`` (all words of the language) and ``score``, the millionths
    floor(1000000 a a / (l r)) at that cut. Phrases with fewer than ``least`` occurrences are left out, and so are those that a
    longer phrase covers in ``covered`` percent of their occurrences or more. Equal scores are ranked by count, then by
    the bytes of the phrase. A null text has no words; a null language counts as ``und``.
    """
    counts = frequent_phrases(docs, longest, least)
    word = F.split("phrase", " ")
    cut = (counts.filter("words > 1").select("lang", "phrase", F.col("n").alias("a"), "words", word.alias("_w"),
                                             F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
           .select("lang", "phrase", "a", "words", "k", F.array_join(F.slice("_w", 1, F.col("k")), " ").alias("left"),
                   F.array_join(F.slice("_w", F.col("k") + 1, F.col("words")), " ").alias("right")))
    stream = counts.filter("words > 0")
    lefts = stream.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")).hint("merge")
    rights = stream.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")).hint("merge")
    wide = "cast({} as decimal(19, 0))".format
    score = F.expr(f"(1000000 * {wide('a')} * {wide('a')}) div ({wide('l')} * {wide('r')})")
    weakest = (cut.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).withColumn("score", score)
               .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    longer = (cut.filter("k = words - 1").select("lang", F.col("left").alias("phrase"), "a")
              .unionByName(cut.filter("k = 1").select("lang", F.col("right").alias("phrase"), "a"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")).hint("merge"))
    kept = weakest.join(longer, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = counts.filter("words = 0").select("lang", "n")
    return (kept.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("bigint"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
