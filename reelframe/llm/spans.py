"""Removing passages that repeat across texts, found as sliding spans of sentences.

The shortest run of at least ``MIN_SENTENCES`` sentences with at least
``MIN_WORDS`` words that begins at a sentence is one span, and so is the
shortest one that ends there.  Spans are hashed and counted over all texts.
Every occurrence of a repeated span but the first in table order is marked, and
marked sentences are removed, so one copy of each passage stays.  Each sentence
of a repeated passage is in a span inside the passage: in the one that begins
with the passage or in the one that ends at the sentence.

Only the hashes of spans are shuffled.  A passage that a third of all texts
share is one row after counting, and its join starts from written tables, so
Spark can split it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.llm.tables import spare, stored

MIN_SENTENCES = 2
MIN_WORDS = 20

#: A sentence with the white space behind it: up to an end mark before a blank, or to the end of the line.
_SENTENCE = re.compile(r"\s*(?:[^\n]*?[.!?](?=\s)|[^\n]+|\n)\s*")


def sentences(text: str) -> list[str]:
    """The sentences of a text with their white space; joined, they are the text."""
    return _SENTENCE.findall(text)


def spans(text: str) -> Iterator[tuple[int, int, int]]:
    """Hash, first and last sentence of every span of a text."""
    parts = [" ".join(part.split()) for part in sentences(text)]
    sizes = np.cumsum([0] + [part.count(" ") + 1 if part else 0 for part in parts])
    digests = np.array([xxhash.xxh3_64_intdigest(part) for part in parts], dtype=np.uint64)
    places = np.arange(len(parts) + 1)
    ends = np.maximum(np.searchsorted(sizes, sizes + MIN_WORDS), places + MIN_SENTENCES)
    firsts = np.minimum(np.searchsorted(sizes, sizes - MIN_WORDS, side="right") - 1, places - MIN_SENTENCES)
    runs = {(first, end) for first, end in enumerate(ends.tolist()) if end <= len(parts)}
    runs.update((first, end) for end, first in enumerate(firsts.tolist()) if first >= 0)
    for first, end in sorted(runs):
        yield xxhash.xxh3_64_intdigest(digests[first:end].tobytes()) - (1 << 63), first, end - 1


def _all_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [(span, row, a, b) for row, text in zip(batch["row"], batch["text"]) for span, a, b in spans(text)]
        yield pd.DataFrame(found, columns=["span", "row", "first", "last"])


def _without(texts: pd.Series, marks: pd.Series) -> pd.Series:
    """Each text without the sentences between the marked positions."""
    out = []
    for text, runs in zip(texts, marks):
        parts = sentences(text)
        gone = np.zeros(len(parts) + 1, np.int64)
        for run in runs:
            gone[run["first"]] += 1
            gone[run["last"] + 1] -= 1
        out.append("".join(part for part, n in zip(parts, np.cumsum(gone)) if not n).strip())
    return pd.Series(out)


def without_repeats(docs: DataFrame, text: str = "text", changed_only: bool = False) -> DataFrame:
    """``docs`` without sentences in any non-first repeated span.

    ``changed_only`` leaves out the rows that keep their whole text.  Null and
    short texts have no spans and stay as they are.  A repeated row loses the
    spans that its first copy keeps, which may leave an empty text.
    """
    row, runs = spare(docs, "_row"), spare(docs, "_runs")
    table = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-texts")
    body = F.col(f"`{text}`")
    source = table.filter(body.isNotNull()).select(F.col(row).alias("row"), body.alias("text"))
    found = stored(source.mapInPandas(_all_spans, "span long, row long, first int, last int"), "sentence-spans")
    place = F.struct("row", "first")
    counted = found.groupBy("span").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("kept")).filter("n > 1")
    repeated = stored(counted.select("span", "kept"), "repeated-spans")
    later = found.join(repeated, "span").filter(place != F.col("kept"))
    marks = later.groupBy(F.col("row").alias(row)).agg(F.collect_set(F.struct("first", "last")).alias(runs))
    marked = table.join(stored(marks, "marked-sentences"), row, "inner" if changed_only else "left")
    cut = F.pandas_udf(_without, "string")
    nothing = F.array().cast("array<struct<first:int,last:int>>")
    clean = F.when(body.isNull(), None).otherwise(cut(F.coalesce(body, F.lit("")), F.coalesce(F.col(runs), nothing)))
    whole = clean if changed_only else F.when(F.col(runs).isNull(), body).otherwise(clean)
    return marked.withColumn(text, whole).select(*(f"`{name}`" for name in docs.columns))
