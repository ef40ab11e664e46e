"""Packing texts into training sequences of a fixed number of tokens by minimum bin slack.

A text becomes its token ids and an end mark.  Texts longer than a sequence
are cut into full pieces and a rest; nothing else is cut.  Pieces then share
sequences so that few tokens of padding remain.

Minimum bin slack fills one sequence at a time: starting from the longest
piece left, a subset-sum search over the lengths that are available finds the
combination that fills the sequence best.  The sums that can be reached are
the set bits of one large number, so adding a piece is a shift.  Pieces of
equal length are alike; the same combination is therefore used as often as the
lengths allow before the search runs again, and its cost follows the number of
different lengths, not the number of pieces.

Pieces are packed in groups of about ``GROUP_PIECES``, spread by a hash, so no
task ever holds more.  Each group leaves at most a few sequences part-filled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.llm.tables import stored
from reelframe.llm.tokens import load

SEQUENCE_TOKENS = 4096
END_ID = 1
GROUP_PIECES = 200_000

_PIECES = "doc_id string, piece int, start long, length long, ids_crc32 long"


def best_combination(counts: np.ndarray, room: int) -> list[int]:
    """Lengths, the longest available first, whose sum comes closest to ``room`` without exceeding it.

    ``counts[n]`` is the number of pieces of length ``n``; at least one length up to ``room`` is available.
    """
    lengths = np.flatnonzero(counts[: room + 1])[::-1]
    first = int(lengths[0])
    left = room - first
    mask = (1 << (left + 1)) - 1
    sums, steps = 1, []
    for n in lengths[np.searchsorted(-lengths, -left) :].tolist():
        for _ in range(min(int(counts[n]) - (n == first), left // n)):
            grown = (sums | sums << n) & mask
            if grown == sums:
                break
            steps.append((n, sums))
            sums = grown
        if sums >> left:
            break
    at, chosen = sums.bit_length() - 1, [first]
    for n, before in reversed(steps):
        if not before >> at & 1:
            chosen.append(n)
            at -= n
    return chosen


def pack(lengths: np.ndarray, room: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the place in it of every piece, given the lengths (1 to ``room``)."""
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=room + 1)
    taken = np.concatenate(([0], np.cumsum(counts)))[: room + 1]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    used = 0
    while counts.any():
        chosen = best_combination(counts, room)
        kinds, per_sequence = np.unique(chosen, return_counts=True)
        times = int((counts[kinds] // per_sequence).min())
        numbers, at = used + np.arange(times), 0
        for n in chosen:
            rows = order[taken[n] : taken[n] + times]
            sequence[rows], offset[rows] = numbers, at
            taken[n] += times
            at += n
        counts[kinds] -= per_sequence * times
        used += times
    return sequence, offset


def pieces(docs: DataFrame, vocabulary: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The pieces of every text: ``doc_id, piece, start, length, ids_crc32``.

    ``start`` counts the text's ids before the piece; ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit numbers.  A null or
    empty text has one piece, the end mark alone.
    """
    end = END_ID.to_bytes(4, "little")
    size = 4 * SEQUENCE_TOKENS

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load(vocabulary)
        for batch in batches:
            rows = []
            texts = ["" if x is None else x for x in batch["text"]]
            for key, ids in zip(batch["doc_id"], tokenizer.encode(texts)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), size)):
                    part = ids[at : at + size]
                    rows.append((key, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    # pandas has no whole numbers with nulls, so ids travel as text.
    source = docs.select(F.col(f"`{doc_id}`").cast("string").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    return source.mapInPandas(cut, _PIECES).withColumn("doc_id", F.col("doc_id").cast(docs.schema[doc_id].dataType))


def pack_texts(docs: DataFrame, vocabulary: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Every piece with its place: the columns of ``pieces``, ``sequence_id`` and ``offset``.

    ``vocabulary`` is a tokenizer file that all executors can read.  Pieces of
    a sequence follow each other from offset 0 without gaps.  Repeated rows
    are packed as often as they occur.  An empty table gives no rows.
    """
    cut = stored(pieces(docs, vocabulary, text, doc_id), "token-pieces")
    groups = -(-cut.count() // GROUP_PIECES)

    def place(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = pack(group["length"].to_numpy(np.int64))
        group["sequence_id"] = (int(group["group"].iloc[0]) << 32) + sequence
        group["offset"] = offset
        return group.drop(columns="group")

    spread = cut.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(max(1, groups))))
    spread = spread.withColumn("doc_id", F.col("doc_id").cast("string"))
    packed = spread.groupBy("group").applyInPandas(place, f"{_PIECES}, sequence_id long, offset long")
    return packed.withColumn("doc_id", F.col("doc_id").cast(cut.schema["doc_id"].dataType))
