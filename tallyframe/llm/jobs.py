"""The corpus operators applied to the stored tables, one job each.

Every job takes the session and the folder that holds the tables, and reads
its whole table. Jobs that need a vocabulary take the folder of the tokenizer
files, by default the one that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import (byte_bpe, exact_dedup, importance, lexical_search, licences, main_text,
                            mixing, personal_data, phrases, simhash, token_store, url_filter, vectors)
from tallyframe.llm.common import ascii_lower, table
from tallyframe.session import scratch_path

URL_RULES = [
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"),
    url_filter.Rule("org", "/fr/", "allow"),
]
BASE_KINDS = ["email", "ip", "card", "phone"]


def _tokenizer_file(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_and_decode(spark: SparkSession, data_dir: str,
                      tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of each document and digests of its ids and of the text decoded from them."""
    ranks = byte_bpe.read_ranks(_tokenizer_file(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    model = byte_bpe.sentencepiece_model(ranks)
    encoded = byte_bpe.encode(table(spark, data_dir, "documents"), model)
    return byte_bpe.decode(encoded, model).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def write_and_read_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                          store: str | None = None) -> DataFrame:
    """Write all documents' token ids to a store, then look each document up by its key.

    ``store`` is the new folder to write, by default one in the checkpoint folder.
    """
    docs = table(spark, data_dir, "documents")
    store = store or scratch_path(spark, "token-store")
    with open(_tokenizer_file(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as file:
        token_store.write_store(docs, store, file.read(), end_id=2)
    return token_store.look_up(spark, store, docs).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def resample_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each document for a good corpus, and whether it was drawn."""
    return importance.resample(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near copies it is in."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between embeddings of cosine 0.9 or more, and the vector that stands for each group."""
    return vectors.near_vectors(table(spark, data_dir, "embeddings"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names, and the licence sentences it holds."""
    return licences.find_licences(table(spark, data_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the one of its exact copies that stays."""
    text = ascii_lower(F.coalesce("text", F.lit("")))
    docs = table(spark, data_dir, "documents").withColumn("text_sha256", F.sha2(text, 256))
    return exact_dedup.exact_duplicates(docs, carry=("text_sha256",))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _of_kinds(kinds: list[str]) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(kinds))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts, all spans, and a digest of the common kinds'."""
    counts = [F.size(_of_kinds([kind])).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return personal_data.find_personal_data(table(spark, data_dir, "documents")).select(
        "doc_id", *counts, F.sha2(_listed(_of_kinds(BASE_KINDS)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mixing.sampled_copies(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"))


def searched_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    return lexical_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_text.extract(pages).withColumn("n_chars", F.char_length("text").cast("long"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language's documents."""
    return phrases.collocations(table(spark, data_dir, "documents"))
