"""Ranked search by words over posting lists in geometric blocks.

A document scores by the rarity of the query's terms it holds and by how often
it holds them for its length. Documents are indexed in segments of fixed size.
Each term's posting list is cut into blocks of documents that resemble each
other, and each block is summed up by the largest weight that any of its
documents gives to each term. A query's score from that summary is one that no
document of the block can pass, so a block is skipped only if even this would
not reach the best documents found so far. The result is exact.

Queries are the caller's list. They are taken in blocks of bounded vocabulary, and
each block is held against all documents; only the terms it asks for are indexed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.chunks import few_at_a_time
from tallyframe.sources.tables import written

MOST_TERMS = 4096  # different terms in a block of queries, unless one query alone has more
SEGMENT = 2048  # documents indexed at a time
BLOCK = 32  # documents in a block, on average
STEP = 16  # summaries are rounded up to multiples of this, to fit in 16 bits

_TABLE = bytes(byte if byte >= 128 or chr(byte).isalnum() else 32
               for byte in bytes(range(256)).lower())
Query = tuple[object, np.ndarray]  # its id and its terms' numbers


def terms_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    return text.translate(_TABLE).split()


def _query_blocks(queries: DataFrame, most_terms: int) -> Iterator[tuple[dict[bytes, int], list[Query]]]:
    numbers: dict[bytes, int] = {}
    block: list[Query] = []
    for query, text in queries.toLocalIterator():
        terms = set(terms_of((text or "").encode()))
        if block and len(numbers.keys() | terms) > most_terms:
            yield numbers, block
            numbers, block = {}, []
        found = [numbers.setdefault(term, len(numbers)) for term in sorted(terms)]
        if found:
            block.append((query, np.array(found)))
    if block:
        yield numbers, block


def _postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Rows ``(id, length, terms, times)`` of the documents that have any term at all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in few_at_a_time(batch.column(1)):
                lengths, terms, times = [], [], []
                for text in texts:
                    words = terms_of(text or b"")
                    asked = [n for n in map(numbers.get, words) if n is not None]
                    found, count = np.unique(np.array(asked, np.int32), return_counts=True)
                    lengths.append(len(words))
                    terms.append(found)
                    times.append(count.astype(np.int32))
                ints = pa.list_(pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(lengths, pa.int64()),
                     pa.array(terms, ints), pa.array(times, ints)],
                    names=["id", "length", "terms", "times"])
                start += len(texts)

    return written(docs.mapInArrow(run, "id long, length long, terms array<int>, times array<int>")
                   .where("length > 0"), None, "postings")


class Segment:
    """Posting lists in blocks over a few documents.

    ``factors`` has a row for each document and a column for each term: what the
    term adds to the document's score for each unit of its weight.
    """

    def __init__(self, factors: np.ndarray):
        self.factors = factors
        self.upper = (-(-factors // STEP)).astype(np.uint16)
        self.most = factors.max(axis=0).astype(np.int64)
        signs = np.random.default_rng(0).choice(np.float32([-1, 1]), (factors.shape[1], 16))
        sketch = factors.astype(np.float32) @ signs
        self.sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1)
        self.lists: dict[int, tuple[list[np.ndarray], np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[list[np.ndarray], np.ndarray]:
        """The term's documents in blocks of similar ones, and the blocks' summaries."""
        if term not in self.lists:
            docs = np.flatnonzero(self.factors[:, term])
            centres = self.sketch[docs[::BLOCK]]
            nearest = np.argmax(self.sketch[docs] @ centres.T, axis=1)
            order = np.argsort(nearest, kind="stable")
            starts = np.flatnonzero(np.diff(nearest[order], prepend=-1))
            docs = docs[order]
            self.lists[term] = (np.split(docs, starts[1:]),
                                np.maximum.reduceat(self.upper[docs], starts, axis=0))
        return self.lists[term]

    def search(self, terms: np.ndarray, weights: np.ndarray, best: "Best") -> None:
        """Offer ``best`` every document that could be among the best."""
        order = np.argsort(-weights * self.most[terms], kind="stable")
        terms, weights = terms[order], weights[order]
        # What documents can score that hold none of the terms before.
        rest = np.cumsum((weights * self.most[terms])[::-1])[::-1]
        seen = np.zeros(len(self.factors), bool)
        for n, term in enumerate(terms):
            if rest[n] < best.least:
                break
            lists, summaries = self.blocks(term)
            bounds = summaries[:, terms].astype(np.int64) @ weights * STEP
            for block in np.argsort(-bounds, kind="stable"):
                if bounds[block] < best.least:
                    break
                docs = lists[block]
                docs = docs[~seen[docs]]
                seen[docs] = True
                best.offer(docs, self.factors[np.ix_(docs, terms)].astype(np.int64) @ weights)


class Best:
    """The ``top`` documents of a query so far; equal scores by id, a null id first."""

    def __init__(self, top: int):
        self.top, self.least = top, 1  # the score that a document needs
        self.kept = np.zeros((3, 0), np.int64)  # scores, whether there is an id, ids
        self.ids = self.known = np.zeros(0, np.int64)  # of the segment being searched

    def offer(self, docs: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            docs = docs[good]
            all_ = np.hstack([self.kept, [scores[good], self.known[docs], self.ids[docs]]])
            self.kept = all_[:, np.lexsort((all_[2], all_[1], -all_[0]))[:self.top]]
            if self.kept.shape[1] == self.top:
                self.least = int(self.kept[0, -1])


def _search_block(docs: DataFrame, numbers: dict[bytes, int], block: list[Query], top: int,
                  query_type: str, segment_size: int) -> DataFrame:
    """Rows ``(query, number, id, score)``: each task's best documents for each query."""
    postings = _postings(docs, numbers)
    count, total = postings.agg(F.count(F.lit(1)), F.sum("length")).first()
    weights = np.zeros(len(numbers), np.int64)
    for term, held in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * count + 2) / (2 * held + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in block]
        for batch in batches:
            for start in range(0, len(batch), segment_size):
                part = batch.slice(start, segment_size)
                # 64 bits are too few for this product in a very large corpus.
                norms = np.array([10 + 90 * n * count // total for n in part["length"].to_pylist()])
                held = part["terms"].value_lengths().to_numpy()
                rows = np.repeat(np.arange(len(part)), held)
                times = part["times"].flatten().to_numpy().astype(np.int64)
                factors = np.zeros((len(part), len(numbers)), np.int32)
                factors[rows, part["terms"].flatten().to_numpy()] = (
                    10**9 * times // (1000 * times + 8 * norms[rows]))
                segment = Segment(factors)
                ids = part["id"].fill_null(0).to_numpy()
                known = part["id"].is_valid().to_numpy(zero_copy_only=False).astype(np.int64)
                for found, (_, terms) in zip(best, block, strict=True):
                    found.ids, found.known = ids, known
                    segment.search(terms, weights[terms], found)
        for number, (found, (query, _)) in enumerate(zip(best, block, strict=True)):
            scores, known, ids = found.kept
            yield pa.RecordBatch.from_arrays(
                [pa.array([query] * len(ids), kind), pa.array([number] * len(ids), pa.int32()),
                 pa.array(ids, mask=known == 0), pa.array(scores)],
                names=["query", "number", "id", "score"])

    kind = pa.int64() if query_type == "long" else pa.string()
    return postings.mapInArrow(run, f"query {query_type}, number int, id long, score long")


def search(docs: DataFrame, queries: DataFrame, top: int = 10, id_col: str = "doc_id",
           text_col: str = "text", query_col: str = "item_id",
           query_text_col: str = "text", most_terms: int = MOST_TERMS,
           segment: int = SEGMENT) -> DataFrame:
    """Each query's ``top`` documents: ``(query id, rank, document id, score)``.

    A term is a run of ASCII letters and digits and characters beyond ASCII, with
    A-Z lower-cased. With N documents that have terms, df of them holding a term
    and tf occurrences in a document, the term adds w * (10**9 tf / (1000 tf + 8 m)),
    where w is 1000 ln((2N + 2) / (2df + 1)) and m is 10 plus 90 times the
    document's length over the mean; all are rounded down. Scores are above 0,
    equal ones are ranked by document id, a null id first.

    Null and empty texts have no terms, so such documents are never found and such
    queries find nothing. Rows that repeat a document or a query count as
    documents and queries of their own. Ids are integers; a query's may be strings.
    """
    kind = "string" if queries.schema[query_col].dataType.typeName() == "string" else "long"
    asked = queries.select(F.col(query_col).cast(kind), query_text_col)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    rank = F.row_number().over(Window.partitionBy("number").orderBy(
        F.desc("score"), F.asc_nulls_first("id")))
    result = docs.sparkSession.createDataFrame([], f"query {kind}, rank int, id long, score long")
    for numbers, block in _query_blocks(asked, most_terms):
        found = _search_block(texts, numbers, block, top, kind, segment)
        result = result.union(found.withColumn("rank", rank).where(F.col("rank") <= top)
                              .select("query", "rank", "id", "score"))
    return result.toDF(query_col, "rank", id_col, "score")
