"""The corpus operators applied to whole tables of a data folder, with production parameters."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm import alignment, chat, decontaminate, extract, packing, quality, resampling, secrets, simhash, spans, surrogates, toxicity, warc
from reelframe.llm.tables import read, stored
from reelframe.runtime import work_dir

VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"


def vocabulary(name: str = VOCABULARY) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in the documents, one row per document and passage."""
    return decontaminate.contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces, each with its place in a training sequence."""
    return packing.pack_texts(read(spark, folder, "documents"), vocabulary())


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The quality measurements of every document and whether the base rules and the full policy keep it."""
    measured = quality.measure(read(spark, folder, "documents").select("doc_id", "text"))
    m = F.col("quality")
    shown = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return measured.select(
        "doc_id",
        *(m[name].alias(name) for name in shown),
        (~quality.passes(m["failed"], "base")).alias("base_failed"),
        quality.passes(m["failed"]).alias("kept"),
        m["failed"].alias("failed_rules"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every credential-like string in the documents with the forest's score and verdict."""
    return secrets.findings(read(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read(spark, folder, "documents"))
    return groups.select("doc_id", simhash.as_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a third of the documents, by a hash of the id, is held out of training."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    labels = read(spark, folder, "labels").filter(~held_out).select("doc_id", "toxic")
    model = toxicity.learn(docs.filter(~held_out), labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def _with_changes(docs: DataFrame, clean: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """All of ``docs`` after ``clean``, with ``changed``: whether the text is another one than before."""
    before = F.xxhash64("text")
    return clean(docs.withColumn("before", before)).withColumn("changed", before != F.col("before")).drop("before")


def private_data_replaced(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with surrogates in place of personal data; ``changed`` tells which held any.

    The key comes from the environment variable SURROGATE_KEY; without one, a
    new key is drawn, so that surrogates can't be linked across runs.
    """
    key = os.environ.get("SURROGATE_KEY", "").encode()[:64] or os.urandom(32)
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return _with_changes(docs, lambda texts: surrogates.pseudonymise(texts, key))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without passages that an earlier one has; ``changed`` tells which lost any."""
    return _with_changes(read(spark, folder, "documents").select("doc_id", "text"), spans.without_repeats)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back, one row per record."""
    return warc.round_trip(read(spark, folder, "pages"), work_dir(spark, "archives"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read(spark, folder, "pages")
    texts = pages.select("page_id", "url", extract.extract(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual its matches are in all documents."""
    files = vocabulary(BYTE_VOCABULARY), vocabulary(PIECE_VOCABULARY)
    found = stored(alignment.aligned(read(spark, folder, "documents"), *files), "aligned-texts")
    rated = alignment.rated(found, alignment.link_counts(found, *files))
    counts = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return rated.select(F.col("doc_id").cast("long").alias("doc_id"), *counts, "groups_sha256")


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's importance for the benchmark's distribution of words, and the rank of those drawn."""
    drawn = resampling.resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Every conversation as training text, read back: its turns, what a model learns from, and the text's length.

    ``rows`` has a row per turn: ``conv_id``, ``turn``, ``role`` and ``text``.
    """
    records = chat.canonical(chat.gather(rows, "conv_id", "turn"))
    written = records.select("conv_id", chat.segments(F.col("turns")).alias("segments"))
    written = written.select("conv_id", "segments", chat.formatted(F.col("segments")).alias("formatted"))
    back = written.select("*", chat.read_turns(F.col("formatted")).alias("turns"))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    learned = F.array_join(chat.learned(F.col("segments")), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
