"""Near-duplicate texts by SimHash, found exactly with vantage-point trees.

A text's 64-bit fingerprint holds, per bit, the majority over the hashes of
its word shingles.  Texts whose fingerprints differ in at most ``MAX_BITS``
bits are linked, and linked texts form groups.

All pairs within that distance are found, without comparing all pairs.  The
64 bits are cut into three blocks; two fingerprints at most four bits apart
differ in at most one bit of some block.  For each block a vantage-point tree
splits the fingerprints by their distance to a vantage point.  By the triangle
inequality, a neighbour one bit away can only lie across the boundary if the
distance is exactly the boundary's, so just that thin shell is copied to both
sides.  Every close pair thus meets in some leaf, where full distances are
compared.  Each level of a tree has one vantage point, chosen on a bounded
sample so that the halves are even and the shell is thin; the depth follows
the number of fingerprints, so leaves stay small at any size.

Fingerprints are made distinct before the search: copies cost nothing more.
A leaf reports each member with the smallest one it is connected to, never all
pairs of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from reelframe.llm.components import components
from reelframe.llm.tables import stored

SHINGLE_WORDS = 4
MAX_BITS = 4

#: First bit and mask of each block.
BLOCKS = ((0, (1 << 21) - 1), (21, (1 << 21) - 1), (42, (1 << 22) - 1))
#: Distance at which a pair must differ at most in one of the blocks.
BLOCK_BITS = MAX_BITS // len(BLOCKS)

#: Fingerprints that a leaf holds on average before shells are copied.
LEAF_SIZE = 256
#: Upper bound of the sample on which vantage points are chosen; all fingerprints are indexed.
SAMPLE_SIZE = 4096


def text_fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as an unsigned number; zero for a null text or one without words."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    line = b" ".join(tokens)
    size = min(words, len(tokens))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(line[a:b], 42) for a, b in zip(starts[: len(tokens) - size + 1].tolist(), ends[size - 1 :].tolist())],
        dtype="<u8",
    )
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[at : at + 65536].view(np.uint8), bitorder="little")
        ones += np.add.reduce(bits.reshape(-1, 64), axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


@F.pandas_udf(LongType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """SimHash of each text, its 64 bits kept in a signed number."""
    return pd.Series(np.array([text_fingerprint(x) for x in texts], dtype=np.uint64).view(np.int64))


def as_hex(bits: Column) -> Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.lpad(F.lower(F.hex(bits)), 16, "0")


def _block_distance(prints: np.ndarray, vantage: int, block: int) -> np.ndarray:
    shift, mask = BLOCKS[block]
    return np.bitwise_count(((prints ^ np.uint64(vantage)) >> np.uint64(shift)) & np.uint64(mask))


def choose_vantage_points(sample: np.ndarray, depth: int, seed: int = 7) -> list[list[tuple[int, int]]]:
    """Per block, ``depth`` vantage points with the largest distance that stays on the near side."""
    rng = np.random.default_rng(seed)
    trees = []
    for block in range(len(BLOCKS)):
        scored = []
        for vantage in rng.choice(sample, size=max(4 * depth, 16)):
            distance = _block_distance(sample, int(vantage), block)
            for near in range(int(np.median(distance)) - 1, int(np.median(distance)) + 2):
                inner = np.mean(distance <= near)
                shell = np.mean((distance <= near) & (distance > near - BLOCK_BITS))
                scored.append((max(inner, 1 - inner + shell) + shell, int(vantage), near))
        best: dict[int, tuple[int, int]] = {}
        for _, vantage, near in sorted(scored):
            best.setdefault(vantage, (vantage, near))
        points = list(best.values())
        trees.append([points[level % len(points)] for level in range(depth)])
    return trees


def leaves(prints: np.ndarray, trees: list[list[tuple[int, int]]]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block, the leaf of every fingerprint and of its copies, with the fingerprints."""
    for block, points in enumerate(trees):
        leaf, held = np.zeros(len(prints), dtype=np.int64), prints
        for vantage, near in points:
            distance = _block_distance(held, vantage, block)
            far = distance > near
            shell = ~far & (distance > near - BLOCK_BITS)
            leaf = np.concatenate((2 * leaf + far, 2 * leaf[shell] + 1))
            held = np.concatenate((held, held[shell]))
        yield block, leaf, held


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position connected to each of ``size`` positions by the links (a, b)."""
    label = np.arange(size)
    while len(a):
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = label[label]
        if np.array_equal(before, label):
            break
    return label


def _reach(rest: np.ndarray, seed: int) -> np.ndarray:
    """Which of ``rest`` are connected to its member ``seed``."""
    open_, found = np.ones(len(rest), dtype=bool), np.array([seed])
    open_[seed] = False
    while len(found):
        now, found = found[:256], found[256:]
        left = np.flatnonzero(open_)
        close = np.zeros(len(left), dtype=bool)
        for at in now:
            close |= np.bitwise_count(rest[left] ^ rest[at]) <= MAX_BITS
        open_[left[close]] = False
        found = np.concatenate((found, left[close]))
    return ~open_


def leaf_links(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a leaf within ``MAX_BITS`` of each other, directly or by steps.

    A large leaf comes from many almost equal fingerprints.  Such a cluster is
    taken out as a whole, from one member outwards, before the others are
    compared in blocks.
    """
    rest = np.unique(prints)
    members, roots = [], []
    while len(rest) > 4096:
        inside = _reach(rest, len(rest) // 2)
        cluster = rest[inside]
        members.append(cluster[1:])
        roots.append(np.full(len(cluster) - 1, cluster[0]))
        rest = rest[~inside]
        if len(cluster) < 64:
            break
    a, b = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for at in range(0, len(rest), 256):
        close = np.bitwise_count(rest[at : at + 256, None] ^ rest[None, at:]) <= MAX_BITS
        i, j = np.nonzero(close)
        a.append(i[i < j] + at)
        b.append(j[i < j] + at)
    label = _roots(len(rest), np.concatenate(a), np.concatenate(b))
    linked = label != np.arange(len(rest))
    return np.concatenate([*members, rest[linked]]), np.concatenate([*roots, rest[label[linked]]])


def _links(prints: DataFrame) -> DataFrame:
    """Links between the distinct fingerprints in the column ``bits``: ``a, b``."""
    total = prints.count()
    depth = max(0, math.ceil(math.log2(max(1, total) / LEAF_SIZE)))
    every = max(1, 2 * total // SAMPLE_SIZE)
    picked = prints.filter(F.pmod(F.xxhash64("bits"), F.lit(every)) == 0).limit(SAMPLE_SIZE).toPandas()["bits"]
    sample = picked.to_numpy(np.int64).view(np.uint64)
    trees = choose_vantage_points(sample, depth) if len(sample) else [[] for _ in BLOCKS]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, leaf, held in leaves(batch["bits"].to_numpy(np.int64).view(np.uint64), trees):
                yield pd.DataFrame({"leaf": leaf * len(BLOCKS) + block, "bits": held.view(np.int64)})

    def compare(leaf: pd.DataFrame) -> pd.DataFrame:
        a, b = leaf_links(leaf["bits"].to_numpy(np.int64).view(np.uint64))
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    placed = prints.select("bits").mapInPandas(place, "leaf long, bits long")
    return placed.groupBy("leaf").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The near-duplicate group of every text: ``doc_id, fingerprint, component_id``, one row per row of ``docs``.

    ``fingerprint`` is a bigint that holds the 64 bits; ``component_id`` is
    the smallest id of the group.  Texts without words, null texts included,
    share the fingerprint zero.  A null id never names a group, unless the
    group has no other; repeated rows fall into one group.
    """
    prints = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), fingerprint(F.col(f"`{text}`")).alias("bits"))
    prints = stored(prints, "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = components(_links(distinct))
    grouped = distinct.join(roots, distinct["bits"] == roots["node"], "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root")
    )
    grouped = stored(grouped, "grouped-fingerprints")
    # Written before it is joined, so that a very large group's join can be split.
    first = stored(grouped.groupBy("root").agg(F.min("first_id").alias("component_id")), "group-names")
    named = stored(grouped.join(first, "root").select("bits", "component_id"), "named-fingerprints")
    return prints.join(named, "bits").select("doc_id", F.col("bits").alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id.

    Of rows that repeat an id, one stays.  Rows with a null id can't be told
    apart by it and all stay.
    """
    key = F.col(f"`{doc_id}`")
    groups = near_duplicates(docs.filter(key.isNotNull()), text, doc_id)
    first = stored(groups.filter("doc_id = component_id").select("doc_id").distinct(), "first-of-group")
    kept = docs.join(first.withColumnRenamed("doc_id", doc_id), doc_id, "left_semi").dropDuplicates([doc_id])
    return kept.select(docs.columns).unionByName(docs.filter(key.isNull()))
