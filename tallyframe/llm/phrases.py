"""Phrases whose words stand together far more often than by chance.

First all words are counted. Frequent phrases are then found by partitioning:
each shard of the corpus is mined on its own at a support lowered to the shard's
share of the text, which a phrase that is frequent overall must reach in some
shard. A last pass counts the phrases found, and their parts, in every shard.
The counts are exact.

In a large corpus the local support is low, and most of what reaches it are chance
meetings of common words. They cannot score high: a phrase scores at most
1000 * n / f, where f counts its first or last word among n words. So only phrases
between rare words are mined at first. A language with too few of them is mined
again between words that are some times as common, until there are enough. The
weakest score among its strongest phrases then tells how common a word at either
end may be in a phrase that scores as much. Where that is more than was allowed,
the language is mined once more up to this count, which settles it.

A shard is a bounded part of one task's texts. Its words are numbered, so that
phrases are counted as arrays of integers, one length after the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyframe.llm.chunks import few_at_a_time
from tallyframe.llm.common import saved, splittable
from tallyframe.operators.readings import with_positions
from tallyframe.sources.tables import written

SHARD_WORDS = 5_000_000  # small shards have a low local support and report much
TASK_BYTES = 8_000_000  # of text; tasks with less are joined
WHOLE_SHARDS = 10  # a corpus of up to so many shards is mined whole at once
RARE_SHARE = 8  # else words so rare that they make up an eighth of the text come first,
RARE_WORDS = 10_000_000  # or so many words of it, which hold enough phrases in a corpus of any size
COMMONER = 16  # then words up to so many times as common, where too few phrases were found
FILTER_BITS = 2**26  # 8 MB
PIECE_END = b"."  # stands for every mark that ends a piece

_ENDS = b".,;:!?\n\x0b\x0c\r"
_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))
_TABLE = bytes.maketrans(_UPPER + b"\t" + _ENDS, _LOWER + b" " + PIECE_END * len(_ENDS))


class _Numbers(dict):
    """Numbers words in the order in which they are met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Shard:
    """The words of a shard's texts in one language, as integers; 0 ends a piece."""

    def __init__(self) -> None:
        self.numbers = _Numbers({PIECE_END: 0})
        self.parts = [np.zeros(1, np.int32)]

    def add(self, text: bytes) -> int:
        """Take in a text and return its length."""
        tokens = text.translate(_TABLE).replace(PIECE_END, b" . ").split()
        tokens.append(PIECE_END)
        self.parts.append(np.fromiter(map(self.numbers.__getitem__, tokens), np.int32, len(tokens)))
        return len(tokens)

    def close(self, lang: str) -> None:
        """Count the words and compute their digests; texts cannot be added any more."""
        self.words = np.concatenate(self.parts)
        self.parts = []
        self.counts = np.bincount(self.words, minlength=len(self.numbers))
        self.counts[0] = 0
        self.names = np.array([xxh64_intdigest(word) for word in self.numbers], np.uint64)
        self.digests = _mixed(np.uint64(xxh64_intdigest(lang.encode())), self.names)

    def phrases(self, longest: int, known: np.ndarray, ends: np.ndarray | None,
                keep: Callable[[np.ndarray, np.ndarray], np.ndarray], beside: bool = False
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]]:
        """For each length from 2: the kept phrases' first places, counts, digests and neighbours.

        Phrases consist of ``known`` words. ``keep`` decides by counts and digests.
        Longer phrases are sought only where both of their parts that lack one word
        were kept. With ``ends``, a mask of words like ``known``, phrases begin and
        end with such words, and only their beginnings must have been kept.
        Neighbours, found if ``beside`` is set, are the words that stand before and
        after a phrase each time, or 0.
        """
        words = self.words
        places = np.flatnonzero((known if ends is None else ends & known)[words])
        number, digests = words, self.digests
        for length in range(2, longest + 1):
            places = places[known[words[places + length - 1]]]
            if ends is None and length > 2:
                places = places[number[places + 1] >= 0]
            if not len(places):
                return
            last = words[places + length - 1]
            _, first, inverse, counts = np.unique(
                number[places].astype(np.int64) * len(self.numbers) + last,
                return_index=True, return_inverse=True, return_counts=True)
            digests = _mixed(digests[number[places[first]]], self.names[last[first]])
            kept = keep(counts, digests)
            told = kept if ends is None else kept & ends[last[first]]
            near = [self._always(places + n, first, inverse)[told] for n in (-1, length)] if beside else []
            yield length, places[first[told]], counts[told], digests[told], near
            number = np.full(len(words), -1, np.int32)
            here = kept[inverse]
            places = places[here]
            number[places] = inverse[here]

    def _always(self, places: np.ndarray, first: np.ndarray, inverse: np.ndarray) -> np.ndarray:
        """For each group of places: the word that stands at all of them, or 0."""
        found = self.words[places]
        one = found[first]
        one[inverse[found != one[inverse]]] = 0
        return one

    def texts(self, places: np.ndarray, length: int) -> pa.Array:
        """The phrases of ``length`` words that start at ``places``."""
        parts = [self.spelled(self.words[places + n]) for n in range(length)]
        return pc.binary_join_element_wise(*parts, " ")

    def spelled(self, numbers: np.ndarray) -> pa.Array:
        """The words with these numbers; null for 0."""
        if not hasattr(self, "known"):
            self.known = pa.array([None, *list(self.numbers)[1:]], pa.binary()).cast(pa.string())
        return self.known.take(pa.array(numbers))


def _mixed(digests: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Digests of phrases that go on with the words of these names."""
    digests = (digests ^ names) * np.uint64(0x9E3779B97F4A7C15)
    return digests ^ digests >> np.uint64(29)


def _shards(batches: Iterator[pa.RecordBatch], most: int
            ) -> Iterator[tuple[int, dict[str, Shard]]]:
    """Gather rows ``(lang, text, size)`` into shards of about ``most`` words.

    A shard comes with the size of its texts and has its languages apart.
    """
    def closed() -> tuple[int, dict[str, Shard]]:
        for lang, shard in shards.items():
            shard.close(lang)
        return total, shards

    shards, words, total = {}, 0, 0
    for batch in batches:
        langs, sizes = iter(batch.column(0).to_pylist()), iter(batch.column(2).to_pylist())
        for texts in few_at_a_time(batch.column(1)):
            for text in texts:
                words += shards.setdefault(next(langs), Shard()).add(text)
                total += next(sizes)
            if words > most:
                yield closed()
                shards, words, total = {}, 0, 0
    if shards:
        yield closed()


def _batch(lang: str, count: int, **columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"lang": pa.array([lang] * count, pa.string()), **columns})


def _passes(bits: np.ndarray, digests: np.ndarray) -> np.ndarray:
    place = digests.view(np.int64) % FILTER_BITS
    return bits[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1


def _filter(digests: DataFrame) -> Broadcast:
    """A bit for each digest, in an array of fixed size."""
    place = F.pmod("digest", F.lit(FILTER_BITS)) + 1  # Spark's bitmaps count from 1
    rows = digests.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, block in rows.toLocalIterator():  # 4 KB each, as many as fit in the array
        bits[(part - 1) * 4096:part * 4096] = np.frombuffer(block, np.uint8)
    return digests.sparkSession.sparkContext.broadcast(bits)


def _frequent_words(texts: DataFrame, support: int, most: int) -> DataFrame:
    """Rows ``(lang, digest, n)``: the frequent words, and a null digest for all words of a language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shards in _shards(batches, most):
            for lang, shard in shards.items():
                digests = pa.array(shard.digests[1:].view(np.int64))
                yield _batch(lang, len(digests), digest=digests, n=pa.array(shard.counts[1:]))
                yield _batch(lang, 1, digest=pa.array([None], pa.int64()), n=pa.array([shard.counts.sum()]))

    return (texts.mapInArrow(count, "lang string, digest long, n long")
            .groupBy("lang", "digest").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= support) | F.col("digest").isNull()))


def _likely(texts: DataFrame, support: int, longest: int, most: int,
            known: Broadcast, ends: Broadcast) -> DataFrame:
    """Phrases between ``ends`` that can have ``support`` occurrences in a language.

    A shard with the share s of all text reports phrases that occur at least
    s * support times in it. Any other one occurs ``spare`` times there at most,
    so the reports also bound each phrase's total from above.
    """
    total = texts.agg(F.sum("size")).first()[0] or 1

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, shards in _shards(batches, most):
            least = max(1, -(-support * size // total))
            for lang, shard in shards.items():
                yield _batch(lang, 1, phrase=pa.array([None], pa.string()), above=pa.array([least - 1]))
                for length, places, counts, _, _ in shard.phrases(
                        longest, _passes(known.value, shard.digests) & (shard.counts > 0),
                        _passes(ends.value, shard.digests), lambda counts, _: counts >= least):
                    yield _batch(lang, len(places), phrase=shard.texts(places, length),
                                 above=pa.array(counts - (least - 1)))

    found = (texts.mapInArrow(mine, "lang string, phrase string, above long")
             .groupBy("lang", "phrase").agg(F.sum("above").alias("above")))
    found = written(found, None, "likely-phrases")
    spare = found.where("phrase is null").select("lang", F.col("above").alias("spare"))
    return (found.where("phrase is not null").join(F.broadcast(spare), "lang")
            .where(F.col("above") + F.col("spare") >= support).select("lang", "phrase"))


def _parts(phrases: DataFrame, longest: int, most: int) -> DataFrame:
    """Digests of phrases and of all phrases and words inside them."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shards in _shards(batches, most):
            for shard in shards.values():
                found = [shard.digests[1:]]
                found += [digests for _, _, _, digests, _ in shard.phrases(
                    longest, shard.counts > 0, None, lambda counts, _: counts > 0)]
                yield pa.RecordBatch.from_pydict({"digest": np.concatenate(found).view(np.int64)})

    return phrases.select("lang", F.col("phrase").cast("binary"), F.lit(0).alias("size")).mapInArrow(
        split, "digest long")


def frequent_phrases(texts: DataFrame, words: DataFrame, support: int = 100, longest: int = 5,
                     shard_words: int = SHARD_WORDS, ends: DataFrame | None = None) -> DataFrame:
    """Rows ``(lang, length, phrase, n, held)``: phrases with ``support`` occurrences in a language.

    ``length`` counts the phrase's words, from 1 to ``longest``. ``held`` tells that
    it never occurs outside a longer one. ``words`` has the frequent words' digests.
    If ``ends`` has some of them, the result is limited to phrases that begin and end
    with these, and to all phrases and words inside such phrases.
    """
    limited = ends is not None
    words = words.where("digest is not null").select("digest")
    known = _filter(words)
    likely = _likely(texts, support, longest, shard_words, known, _filter(ends) if limited else known)
    sought = _parts(likely, longest, shard_words)
    bits = _filter(sought if limited else sought.union(words))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shards in _shards(batches, shard_words):
            for lang, shard in shards.items():
                known = _passes(bits.value, shard.digests) & (shard.counts > 0)
                numbers = np.flatnonzero(known)
                none = pa.nulls(len(numbers), pa.string())
                yield rows(lang, 1, shard.spelled(numbers), shard.counts[numbers], none, none)
                for length, places, counts, _, near in shard.phrases(
                        longest, known, None, lambda _, digests: _passes(bits.value, digests), beside=True):
                    yield rows(lang, length, shard.texts(places, length), counts, *map(shard.spelled, near))

    def rows(lang: str, length: int, phrases: pa.Array, counts: np.ndarray,
             before: pa.Array, after: pa.Array) -> pa.RecordBatch:
        return _batch(lang, len(phrases), length=pa.array([length] * len(phrases), pa.int32()),
                      phrase=phrases, n=pa.array(counts), before=before, after=after)

    def always(side: str) -> Column:
        return (F.count(side) == F.count(F.lit(1))) & (F.min(side) == F.max(side))

    counted = texts.mapInArrow(
        count, "lang string, length int, phrase string, n long, before string, after string")
    return counted.groupBy("lang", "length", "phrase").agg(
        F.sum("n").alias("n"), ((F.col("length") < longest) & F.coalesce(
            always("before") | always("after"), F.lit(False))).alias("held")
    ).where(F.col("n") >= support)


def _words(first, count) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, count), " ")


def _strongest(found: DataFrame, sizes: DataFrame, most: int) -> DataFrame:
    """Each language's ``most`` strongest phrases among those found."""
    found = saved(found)
    counts = found.select("lang", "phrase", "n")
    free = found.where("length > 1 and not held").withColumnRenamed("n", "a")
    cuts = free.select("lang", "length", "phrase", "a", F.explode(
        F.sequence(F.lit(1), F.col("length") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _words(F.lit(1), F.col("k")).alias("left"),
        _words(F.col("k") + 1, F.col("length") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)),
                         ["lang", side])
    score = F.expr("(1000BD * cast(a as decimal(18)) * cast(n as decimal(16))) div "
                   "(cast(l as decimal(18)) * cast(r as decimal(18)))")
    scored = cuts.join(sizes, "lang").select("lang", "phrase", "a", "n", F.struct(
        score.alias("score"), "k", "l", "r").alias("cut"))
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min("cut").alias("cut")).select(
        "lang", (-F.col("cut.score")).alias("down"), (-F.col("a")).alias("often"), "phrase",
        "a", "cut.l", "cut.r", "n", "cut.score")
    placed = with_positions(weakest, ["lang", "down", "often", "phrase"])
    before = placed.groupBy("lang").agg((F.min("position") - 1).alias("before"))
    return placed.join(before, "lang").withColumn("rank", F.col("position") - F.col("before")).where(
        F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _rare_words(words: DataFrame) -> DataFrame:
    """Rows ``(lang, top, most)``: words that occur at most so often are a language's rare ones.

    Together they make up at most one in ``RARE_SHARE`` of its words and ``RARE_WORDS``.
    ``top`` counts its commonest word, or is 0 if none is frequent.
    """
    frequent = F.col("digest").isNotNull()
    grades = words.groupBy("lang", F.length(F.bin("n")).alias("bits")).agg(  # 64 at most a language
        F.coalesce(F.sum(F.when(frequent, F.col("n"))), F.lit(0)).alias("frequent"),
        F.coalesce(F.max(F.when(frequent, F.col("n"))), F.lit(0)).alias("top"),
        F.sum(F.when(~frequent, F.col("n"))).alias("all"))
    language = Window.partitionBy("lang")
    rare = F.sum("frequent").over(language.orderBy("bits")) <= F.least(
        F.sum("all").over(language) / RARE_SHARE, F.lit(RARE_WORDS))
    return grades.withColumn("rare", rare).groupBy("lang").agg(
        F.max("top").alias("top"),
        F.expr("shiftleft(1L, coalesce(max(if(rare, bits, null)), 0)) - 1").alias("most"))


def _commoner_words(limits: DataFrame, found: DataFrame, support: int, most: int) -> DataFrame:
    """New ``limits`` for the languages whose ``most`` strongest phrases may not all be found yet."""
    # With a word at an end that is commoner than this, a phrase scores less than the last one found.
    enough = found.where((F.col("rank") == most) & (F.col("score") > 0)).select(
        "lang", F.expr("cast(1000BD * n div score as long)").alias("enough"))
    return limits.join(enough, "lang", "left").where(
        F.least("top", "enough") > F.col("most")).select("lang", "top", F.coalesce(
            "enough", F.greatest("most", F.lit(support)) * COMMONER).alias("most"))


def _in_tasks(texts: DataFrame) -> DataFrame:
    """The texts in tasks of ``TASK_BYTES`` or more."""
    size = texts.agg(F.sum("size")).first()[0] or 0
    return texts.coalesce(1 + size // TASK_BYTES)


def collocations(docs: DataFrame, support: int = 100, longest: int = 5, most: int = 2000,
                 text_col: str = "text", lang_col: str = "lang",
                 shard_words: int = SHARD_WORDS) -> DataFrame:
    """Each language's ``most`` strongest phrases: ``(lang, rank, phrase, a, l, r, n, score)``.

    Texts are split into pieces at ``. , ; : ! ?`` and line ends, pieces into words
    at spaces and tabs; A-Z count as a-z. A phrase is 2 to ``longest`` neighbouring
    words of a piece with at least ``support`` occurrences (``a``), overlapping ones
    included. Cut in two parts with ``l`` and ``r`` occurrences, among the
    language's ``n`` words, it scores 1000 * a * n / (l * r), rounded down; its
    weakest cut counts, of equal ones the first. A phrase that never occurs
    outside a longer one is left out.

    A null text is empty, a null language ``und``. Repeated rows count each time.
    Without frequent phrases, as in an empty table, there are no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"),
                        text.alias("text"), F.octet_length(text).cast("long").alias("size"))
    joined = _in_tasks(texts)
    words = saved(_frequent_words(joined, support, shard_words))
    sizes = words.where("digest is null").select("lang", "n")

    def strongest(texts: DataFrame, limits: DataFrame | None = None) -> DataFrame:
        ends = None
        if limits is not None:
            ends = words.where("digest is not null").join(F.broadcast(limits), "lang").where(
                "n <= most").select("digest")
        return _strongest(frequent_phrases(texts, words, support, longest, shard_words, ends), sizes, most)

    if (sizes.agg(F.sum("n")).first()[0] or 0) <= WHOLE_SHARDS * shard_words:
        return strongest(joined)
    limits = saved(_rare_words(words))
    found = saved(strongest(joined, limits))
    while not (limits := saved(_commoner_words(limits, found, support, most))).isEmpty():
        langs = F.broadcast(limits.select("lang"))
        again = _in_tasks(texts.join(langs, "lang", "left_semi"))
        found = saved(found.join(langs, "lang", "left_anti").unionByName(strongest(again, limits)))
    return found
