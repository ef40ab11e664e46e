"""Finding passages of a benchmark in texts, also when they were edited.

A passage counts as leaked if a stretch of the text has an edit distance to it
of at most a fifth of its length.  Letter case, ASCII punctuation and white
space are ignored.

Edit distance has no cheap index, Hamming distance has.  A random walk over a
string (Chakraborty, Goldenberg and Koucky) copies each character one or more
times, by coins that depend on the step and the character; two strings few
edits apart soon walk in step again, so their outputs agree in many places.
Outputs that agree in all places of a sample, in any of many repeated samples,
make a candidate, which an exact edit distance then decides.

Walks start at every character of a passage, but only at every ``stride``-th
character of a text, so each stretch as long as a passage is met by several
walks.  How far a walk goes depends on the passages' size (see ``TIERS``).
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from reelframe.llm.tables import portions

SIMILARITY = 0.8

#: Per least length of a passage: characters between walks in a text, steps of a walk, places per sample.
#: A walk moves on at every other step, so it stays inside the passage wherever it meets it.
TIERS = {56: (18, 64, 11), 28: (12, 32, 11), 14: (6, 16, 9)}

#: Samples per walk.  With 64, over nine tenths of the passages at the similarity limit are met.
SAMPLES = 64

#: The part of all places in which candidates agree; unrelated texts stay well below.
LEAST_AGREEMENT = 0.5

#: Characters of passages that are indexed at once, at about 2 kB of memory each, and of all that a function carries.
INDEXED_CHARS, CARRIED_CHARS = 100_000, 20_000_000

MATCHES = ArrayType(
    StructType(
        [
            StructField("item_id", LongType()),
            StructField("at_word", IntegerType()),
            StructField("distance", IntegerType()),
            StructField("similarity", DoubleType()),
        ]
    )
)

_PLAIN = bytes.maketrans(*(lambda marks: (marks, b" " * len(marks)))(rb"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~"""))


def plain(text: str | None) -> bytes:
    """The lower-case words of a text, without ASCII punctuation, joined by one blank."""
    return b" ".join((text or "").lower().encode("utf-8", "replace").translate(_PLAIN).split())


def edit_distances(passages: list[bytes], which: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Per text, the smallest edit distance between ``passages[which]`` and any stretch of it.

    Myers' bit vectors in blocks of 64 characters, for all texts at a time.
    Passages end at the last bit; the bits before them match any character.
    """
    blocks = -(-max(map(len, passages)) // 64)
    match = np.zeros((len(passages), 256, blocks), np.uint64)
    up = np.zeros((len(passages), blocks), np.uint64)
    for number, passage in enumerate(passages):
        place = np.arange(64 * blocks - len(passage), 64 * blocks)
        bit = np.uint64(1) << (place % 64).astype(np.uint64)
        np.bitwise_or.at(match[number], (np.frombuffer(passage, np.uint8), place // 64), bit)
        np.bitwise_or.at(up[number], place // 64, bit)
        match[number] |= ~up[number]
    up = np.ascontiguousarray(up[which].T)
    down = np.zeros_like(up)
    width = max(map(len, texts))
    letters = np.frombuffer(b"".join(text.ljust(width, b"\0") for text in texts), np.uint8).reshape(len(texts), width)
    distance = np.array([len(passage) for passage in passages])[which]
    best, one, top = distance.copy(), np.uint64(1), np.uint64(63)
    for letter in letters.T:
        equal = match[which, letter].T
        more = less = np.uint64(0)
        for block in range(blocks):
            rise, fall, same = up[block], down[block], equal[block]
            vertical, same = same | fall, same | less
            level = (((same & rise) + rise) ^ rise) | same
            grow, shrink = fall | ~(level | rise), rise & level
            right, left = (grow << one) | more, (shrink << one) | less
            more, less = grow >> top, shrink >> top
            up[block], down[block] = left | ~(vertical | right), right & vertical
        distance += more.astype(np.int64) - less.astype(np.int64)
        np.minimum(best, distance, out=best)
    return best


def embed(held: np.ndarray, starts: np.ndarray, steps: int) -> np.ndarray:
    """The output of the walk from each of ``starts`` over the characters ``held``: a row per step."""
    coins = np.random.default_rng(1).integers(0, 2, (steps, 256), dtype=np.int32)
    at = starts.astype(np.int32)
    out = np.empty((steps, len(at)), np.uint8)
    for step in range(steps):
        np.take(held, at, out=out[step])
        at += coins[step].take(out[step])
    return out


class Index:
    """The walks over passages of one tier, to be looked up by samples of their places."""

    def __init__(self, lines: dict[int, bytes], stride: int, steps: int, places: int) -> None:
        self.stride, self.steps = stride, steps
        reach = steps // 2
        rng = np.random.default_rng(2)
        # A sample's key is a weighted sum of its places, exact in doubles.
        self.weights = np.zeros((SAMPLES, steps))
        for row in self.weights:
            row[rng.choice(steps, places, replace=False)] = rng.integers(1, 2**40, places)
        numbers, sizes = np.array(list(lines)), np.array([len(line) - reach + 1 for line in lines.values()])
        held = np.frombuffer(b"".join(line + bytes(steps) for line in lines.values()), np.uint8)
        begins = np.cumsum([0, *(len(line) + steps for line in lines.values())])[:-1]
        self.number = np.repeat(numbers, sizes)
        self.inside = np.concatenate([np.arange(size) for size in sizes])
        walks = embed(held, np.repeat(begins, sizes) + self.inside, steps)
        self.walks = np.ascontiguousarray(walks.T)
        keys = self.sampled(walks)
        self.mask = (1 << (16 * len(self.number)).bit_length()) - 1
        self.present = np.zeros((SAMPLES, self.mask + 1), dtype=bool)
        for row, present in zip(keys, self.present):
            present[row & self.mask] = True
        keys = (keys * SAMPLES + np.arange(SAMPLES)[:, None]).ravel()
        order = np.argsort(keys)
        self.keys, self.walk = keys[order], (order % len(self.number)).astype(np.int32)

    def sampled(self, walks: np.ndarray) -> np.ndarray:
        """The keys of all samples, a row each.  Small products stay in one thread, which tasks want."""
        parts = [self.weights @ walks[:, at : at + 64] for at in range(0, walks.shape[1], 64)]
        return np.concatenate(parts, axis=1).astype(np.int64)

    def candidates(self, held: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Distinct pairs of a passage's number and the place in ``held`` where it would begin."""
        walks = embed(held, starts, self.steps)
        keys = self.sampled(walks)
        met = [np.flatnonzero(present.take(row & self.mask)) for row, present in zip(keys, self.present)]
        key = np.concatenate([row[at] * SAMPLES + sample for sample, (row, at) in enumerate(zip(keys, met))])
        first = np.searchsorted(self.keys, key)
        met, key, first = (x[self.keys[np.minimum(first, len(self.keys) - 1)] == key] for x in (np.concatenate(met), key, first))
        count = np.searchsorted(self.keys, key, "right") - first
        walk = self.walk[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]
        both = np.unique(np.repeat(met, count) * len(self.number) + walk)
        window, walk = np.divmod(both, len(self.number))
        near = (walks.T[window] == self.walks[walk]).sum(axis=1) >= LEAST_AGREEMENT * self.steps
        window, walk = window[near], walk[near]
        return np.unique(np.stack([self.number[walk], starts[window] - self.inside[walk]], axis=1), axis=0)


class Passages:
    """Passages of a benchmark, ready to be searched for."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.items = [(key, line) for key, text in items if (line := plain(text))]
        self.short = [n for n, (_, line) in enumerate(self.items) if len(line) < min(TIERS)]
        self.indexes = []
        rest = set(range(len(self.items))) - set(self.short)
        for least, shape in TIERS.items():
            lines = {n: self.items[n][1] for n in sorted(rest) if len(self.items[n][1]) >= least}
            rest -= set(lines)
            if lines:
                self.indexes.append(Index(lines, *shape))

    def search(self, lines: list[bytes]) -> list[dict[int, tuple[int, int, int, float]]]:
        """Per text, by passage: item id, word where it begins, edit distance, similarity."""
        best: list[dict[int, tuple[int, int, int, float]]] = [{} for _ in lines]
        for row, line in enumerate(lines):
            for number in self.short:
                key, words = self.items[number]
                at = f" {line.decode('latin-1')} ".find(f" {words.decode('latin-1')} ")
                if at >= 0:
                    best[row][number] = (key, line.count(b" ", 0, at), 0, 1.0)
        for index in self.indexes:
            begins = np.cumsum([0, *(len(line) + 1 for line in lines)])
            held = np.frombuffer(b" ".join(lines) + bytes(index.steps + 1), np.uint8)
            # Places count from the start of each text, so results don't depend on its neighbours.
            starts = np.concatenate([np.arange(at, at + len(line), index.stride) for at, line in zip(begins, lines)])
            for at in range(0, len(starts), 262_144):
                some = [starts[i : i + 16_384] for i in range(at, min(at + 262_144, len(starts)), 16_384)]
                self._decide(np.concatenate([index.candidates(held, x) for x in some]), lines, begins, best)
        return best

    def _decide(self, pairs: np.ndarray, lines: list[bytes], begins: np.ndarray, best: list[dict]) -> None:
        """Keep of the candidates those within the edit distance."""
        sizes = np.array([len(line) for _, line in self.items])
        # A passage with insertions may seem to begin before its text; its middle is always inside.
        rows = np.searchsorted(begins, pairs[:, 1] + sizes[pairs[:, 0]] // 2, "right") - 1
        rows = np.clip(rows, 0, len(lines) - 1)
        order = np.lexsort((pairs[:, 1], rows, pairs[:, 0], sizes[pairs[:, 0]]))
        tried: list[tuple[int, int, int]] = []
        for row, (number, place) in zip(rows[order].tolist(), pairs[order].tolist()):
            at = place - int(begins[row])
            # Neighbouring places are covered by one look at a slightly longer stretch.
            if not tried or tried[-1][:2] != (row, number) or at - tried[-1][2] > sizes[number] // 10:
                tried.append((row, number, at))
        for some in portions([int(sizes[number]) for _, number, _ in tried], 500_000):
            texts = []
            for row, number, at in tried[some]:
                size = int(sizes[number])
                texts.append(lines[row][max(0, at - size // 5) : max(0, at + size + size // 5 + size // 10)])
            numbers, which = np.unique([number for _, number, _ in tried[some]], return_inverse=True)
            distances = edit_distances([self.items[n][1] for n in numbers], which, texts)
            for (row, number, at), distance in zip(tried[some], distances.tolist()):
                key, line = self.items[number]
                known = best[row].get(number)
                if distance <= (1 - SIMILARITY) * len(line) and (not known or distance < known[2]):
                    best[row][number] = (key, lines[row].count(b" ", 0, max(0, at)), distance, 1 - distance / len(line))


def leaks(benchmark: DataFrame, texts: Column, text: str = "text", item_id: str = "item_id") -> Column:
    """A column with the passages of ``benchmark`` found in ``texts``: an array of ``MATCHES`` structs.

    Each passage is given once per text, where it fits best.  Null and empty
    texts contain none, and passages without words are never found.  Passages
    of under 14 characters are found only unedited, as whole words.

    The passages are sent to the tasks, which index a bounded part at a time;
    the work grows with the size of the benchmark.
    """
    items = benchmark.select(F.col(f"`{item_id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    items = items.filter("id IS NOT NULL AND text IS NOT NULL").distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // CARRIED_CHARS

    def search(block: int) -> Column:
        chosen = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        passages = sorted((row["id"], row["text"]) for row in chosen.collect())
        parts = list(portions([len(x) for _, x in passages], INDEXED_CHARS))
        ready: list[Passages] = []

        def find(column: pd.Series) -> pd.Series:
            lines, found = [plain(x) for x in column], [[] for _ in column]
            for part in parts:
                if len(parts) > 1 or not ready:
                    ready[:] = [Passages(passages[part])]
                for group in portions([len(x) for x in lines], 10_000_000):
                    for kept, new in zip(found[group], ready[0].search(lines[group])):
                        kept += [dict(zip(MATCHES.elementType.names, x)) for x in new.values()]
            return pd.Series(found)

        # Otherwise Spark would search a second time, to leave out empty results early.
        return F.pandas_udf(find, MATCHES).asNondeterministic()(texts)

    return reduce(lambda a, b: F.concat(a, b), [search(block) for block in range(blocks)])


def contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per text and leaked passage: ``doc_id, item_id, at_word, distance, similarity``."""
    found = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), leaks(benchmark, F.col(f"`{text}`")).alias("found"))
    return found.select("doc_id", F.inline("found"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text contains no passage of ``benchmark``, unchanged."""
    return docs.filter(F.size(leaks(benchmark, F.col(f"`{text}`"))) == 0)
