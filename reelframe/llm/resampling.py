"""Drawing texts so that they are distributed like a target corpus.

Texts are drawn without replacement with a chance in proportion to their
importance: how much likelier their words are in the target than in the whole
corpus.  Words, or runs of words, are hashed into buckets, and a bucket's gain
is the logarithm of its smoothed frequency in the target over that in the
corpus.  A text's weight is the sum of its gains, and adding Gumbel noise to
the weights turns the draw into taking the highest scores.

Words are found for many texts at once: the texts are joined with a sentinel
behind each, a single pass of a regular expression finds all words, and the
places of the sentinels tell which runs of words would cross from one text into
the next.  What remains is counted in one vector per task.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.llm.tables import portions, stored
from reelframe.operators.ordered import number_rows

BUCKETS = 10_000
#: Consecutive words that make the longest feature.
LONGEST = 1
#: Texts with fewer words are never drawn.
LEAST_WORDS = 20
BYTES_AT_ONCE = 4_000_000

#: Ends a text among others; no UTF-8 text has this byte.
_SENTINEL = b"\xff"
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
#: Digits, lower-case letters and everything beyond ASCII make words.
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F\xFF]+|\xFF")


def features(texts: list[bytes | None], longest: int = LONGEST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of words of each text; then for every feature of all texts its text's position and its bucket."""
    found = _WORD.findall(b"".join([(text or b"") + _SENTINEL for text in texts]).translate(_LOWER))
    ends, at = np.empty(len(texts), np.int64), -1
    for i in range(len(texts)):
        ends[i] = at = found.index(_SENTINEL, at + 1)
    text_of = np.searchsorted(ends, np.arange(len(found)))
    owners, buckets = [], []
    hashes = [*map(crc32, found)]
    for n in range(1, longest + 1):
        if n > 1:
            # A checksum can be carried on, so a run's comes from that of the run without its last word.
            hashes = [crc32(word, crc32(b" ", before)) for word, before in zip(found[n - 1 :], hashes)]
        last = np.arange(n - 1, len(found))
        first = text_of[: len(last)]
        inside = (text_of[last] == first) & (last < ends[first])
        owners.append(first[inside])
        buckets.append(np.array(hashes, np.int64)[inside] % BUCKETS)
    return np.diff(ends, prepend=-1) - 1, np.concatenate(owners), np.concatenate(buckets)


def frequencies(texts: DataFrame, text: str = "text", longest: int = LONGEST) -> np.ndarray:
    """How often each bucket's features occur in all texts of a table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            rows = batch["text"].to_pylist()
            for part in portions([len(x or b"") for x in rows], BYTES_AT_ONCE):
                total += np.bincount(features(rows[part], longest)[2], minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    partial = texts.select(F.col(f"`{text}`").cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in partial.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's frequency in the target over that in the corpus, rounded down."""
    all_s, all_t = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    pairs = zip(corpus.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * all_s / ((s + 1) * all_t))) for s, t in pairs], np.int64)


def weigh(texts: Column, gain: np.ndarray, longest: int = LONGEST) -> Column:
    """``n_words``, ``n_features`` and ``weight`` of each text; all are zero for null texts and those without words."""

    def weigh_all(column: pa.Array) -> pa.Array:
        rows, out = column.to_pylist(), []
        for part in portions([len(x or b"") for x in rows], BYTES_AT_ONCE):
            n_words, owner, bucket = features(rows[part], longest)
            # Sums of whole numbers below 2 ** 53 are exact.
            sums = [np.bincount(owner, values, len(n_words)).astype(np.int64) for values in (None, gain[bucket])]
            out.append(np.column_stack((n_words, *sums)))
        table = np.concatenate(out) if out else np.zeros((0, 3), np.int64)
        return pa.StructArray.from_arrays([pa.array(x) for x in table.T.copy()], ["n_words", "n_features", "weight"])

    return F.arrow_udf(weigh_all, "n_words long, n_features long, weight long")(texts.cast("binary"))


def noise(doc_id: Column, seed: int) -> Column:
    """A thousandfold draw from the Gumbel distribution that depends on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """Every text's importance and, if drawn, its rank: ``doc_id, n_words, n_features, weight, score, rank``.

    Of the texts with at least ``LEAST_WORDS`` words ``percent`` in a hundred
    are drawn, those with the highest scores; the smaller id wins a tie, and
    rows that repeat an id are told apart in any order.  ``rank`` is null for
    all others.  An empty target favours texts with rare words.  The draw can
    be repeated: it depends on the texts, the ids and the seed alone.
    """
    gain = gains(frequencies(docs, text), frequencies(target, text))
    key = F.col(f"`{doc_id}`")
    scored = docs.select(key.alias("doc_id"), weigh(F.col(f"`{text}`"), gain).alias("found"))
    scored = scored.select("doc_id", "found.*").withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    scored = stored(scored, "importance")
    long_enough = F.col("n_words") >= LEAST_WORDS
    drawn = scored.filter(long_enough).count() * percent // 100
    order = [long_enough.desc(), F.desc("score"), F.asc("doc_id")]
    ranked = number_rows(scored, order, row_number="rank")
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
