"""Aligning the tokens that two tokenizers make of the same texts.

Places where tokens of both tokenizers end cut a text into groups.  Two tokens
are linked where their bytes overlap, and a pair of ids counts the texts that
hold it linked.  These counts tell which token of the other vocabulary stands
best for a token, as needed to carry embeddings or losses from one model to
another.

Most tokens have a twin, a token of the same bytes in the other vocabulary,
and most groups are a token and its twin.  An array from each id to its twin,
made once per vocabulary, recognises such links, and their texts are counted
in a vector as long as the vocabulary.  Only the other links become pairs that
are shuffled.

Neither tokenizer joins a character with a blank behind it, so the tokens of a
text are those of its words, one after the other.  Each worker aligns a word
once and looks it up from then on, in a memory of bounded size.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelframe.llm.tables import portions, stored

#: Words that a worker remembers, beside those of the texts at hand, and characters of text that it aligns at once.
MAX_WORDS = 500_000
CHARS_AT_ONCE = 4_000_000

#: Where a new word begins in a text with runs of blanks.
_WORD_START = re.compile(r"(?<=\S)(?= \S)")

#: How byte-level tokenizers split a text before they merge bytes.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_ALIGNED = (
    "row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "twins array<int>, twin_times array<int>, pairs array<long>, pair_times array<int>"
)


def byte_tokens(path: str) -> tuple[Callable[[str], list[int]], list[bytes]]:
    """The encoder of a byte-level tokenizer file, for which special tokens are plain text, and the bytes of each id.

    The merges must rank as their ids do, as in all vocabularies that were trained by merging.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = sorted(set(range(256)) - visible)
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    names = sorted(model["vocab"], key=model["vocab"].get)
    tokens = [bytes([byte[c] for c in name]) if set(name) <= byte.keys() else name.encode() for name in names]
    merged = [model["vocab"]["".join(x) if isinstance(x, list) else x.replace(" ", "")] for x in model["merges"]]
    if merged != list(range(256, 256 + len(merged))):
        raise ValueError(f"{path}: merges aren't in the order of their ids")
    ranks = {token: i for i, token in enumerate(tokens[: 256 + len(merged)])}
    encoding = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    return encoding.encode_ordinary, tokens


def piece_tokens(path: str) -> tuple[SentencePieceProcessor, list[bytes]]:
    """A sentence-piece model, which puts a blank before each text, and the bytes of each id."""
    model = SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any("▁" in name.lstrip("▁") for name in names):
        raise ValueError(f"{path}: tokens that go on behind a blank can't be aligned word by word")
    return model, [
        bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()
        for i, name in enumerate(names)
    ]


def twin_ids(ours: list[bytes], theirs: list[bytes]) -> np.ndarray:
    """For each of our ids the first of their ids with the same bytes, or -1."""
    first: dict[bytes, int] = {}
    for i, token in enumerate(theirs):
        first.setdefault(token, i)
    return np.array([first.get(token, -1) for token in ours], np.int64)


def words_of(text: str) -> list[str]:
    """The words of a text, each without the blank before it."""
    if "  " in f" {text} ":
        return [word[1:] for word in _WORD_START.split(f" {text}")]
    return text.split(" ")


class Aligner:
    """Aligns texts word by word, remembering for each word its counts, its links and its groups as text."""

    def __init__(self, byte_path: str, piece_path: str) -> None:
        self._encode, self._our_bytes = byte_tokens(byte_path)
        self._pieces, self._their_bytes = piece_tokens(piece_path)
        self._our_sizes, self._their_sizes = [*map(len, self._our_bytes)], [*map(len, self._their_bytes)]
        self.n_theirs = len(self._their_bytes)
        self.twin = twin_ids(self._our_bytes, self._their_bytes)
        self._forget()

    def _forget(self) -> None:
        self._number: dict[str, int] = {}
        self._groups: list[str | None] = []
        self._counts, self._links, self._ends = array("q"), array("q"), array("q", [0])

    def _learn(self, words: list[str]) -> None:
        for word, b in zip(words, self._pieces.encode(words, num_threads=1)):
            a, data = self._encode(f" {word}"), f" {word}".encode("utf-8", "replace")
            kept = b"".join([self._our_bytes[i] for i in a]) == data == b"".join([self._their_bytes[i] for i in b])
            groups = self._align(a, b) if kept else []
            self._number[word] = len(self._groups)
            self._groups.append(";".join(groups) if kept else None)
            self._counts.extend((len(a), len(b), len(groups)))
            self._ends.append(len(self._links))

    def _align(self, a: list[int], b: list[int]) -> list[str]:
        """The groups of a word's ids as ``a1,a2|b1``; the links between them are added to the remembered ones."""
        groups, i, j = [], 0, 0
        while i < len(a):
            first_a, first_b = i, j
            ahead = self._our_sizes[a[i]] - self._their_sizes[b[j]]
            self._links.append(a[i] * self.n_theirs + b[j])
            while ahead:
                # Whichever token ends first is followed by the next one of its tokenizer.
                if ahead < 0:
                    i += 1
                    ahead += self._our_sizes[a[i]]
                else:
                    j += 1
                    ahead -= self._their_sizes[b[j]]
                self._links.append(a[i] * self.n_theirs + b[j])
            i, j = i + 1, j + 1
            groups.append(f"{','.join(map(str, a[first_a:i]))}|{','.join(map(str, b[first_b:j]))}")
        return groups

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Per text its numbers of our tokens, their tokens, groups and links, and the hash of its groups.

        Then, for all texts together, their different links: the text's position, the link and how often it occurs.
        A link is ``our id * n_theirs + their id``.
        """
        words = [words_of(text) if text else [] for text in texts]
        new = set().union(*words) - self._number.keys()
        if len(self._number) + len(new) > MAX_WORDS:
            self._forget()
            new = set().union(*words)
        self._learn(list(new))
        numbers = [[self._number[word] for word in row] for row in words]
        hashes = []
        for at, row in enumerate(numbers):
            groups = [self._groups[word] for word in row]
            if None in groups:
                numbers[at] = groups = []
            hashes.append(hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        word = np.fromiter((x for row in numbers for x in row), np.int64)
        text = np.repeat(np.arange(len(texts)), [*map(len, numbers)])
        ends, links = np.array(self._ends), np.array(self._links)
        n_links = ends[word + 1] - ends[word]
        counts = np.column_stack((np.array(self._counts).reshape(-1, 3)[word], n_links))
        per_text = np.column_stack([np.bincount(text, counts[:, i], len(texts)) for i in range(4)]).astype(np.int64)
        places = np.repeat(ends[word + 1] - np.cumsum(n_links), n_links) + np.arange(n_links.sum())
        span = len(self._our_bytes) * self.n_theirs
        different, times = np.unique(np.repeat(text, n_links) * span + links[places], return_counts=True)
        return per_text, hashes, different // span, different % span, times


@lru_cache(maxsize=2)
def load(byte_path: str, piece_path: str) -> Aligner:
    """The aligner of this worker for two vocabulary files."""
    return Aligner(byte_path, piece_path)


def _lists(owners: np.ndarray, n: int, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """``values`` as one list for each of ``n`` rows; ``owners`` are the ascending rows."""
    return pa.ListArray.from_arrays(np.searchsorted(owners, np.arange(n + 1)).astype(np.int32), pa.array(values, kind))


def aligned(docs: DataFrame, byte_path: str, piece_path: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The alignment of every text: the columns of ``_ALIGNED`` and ``doc_id``, one row per row of ``docs``.

    ``row`` is a number of its own for every row.  ``twins`` has the text's
    different links between a token and its twin, as our ids, and ``pairs`` all
    others, as ``our id * size of their vocabulary + their id``, each with the
    times it occurs.  Null and empty texts, and those that a tokenizer doesn't
    keep byte by byte, have no tokens: their counts are zero and their hash is
    empty.  Both files must be readable by all executors.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = load(byte_path, piece_path), TaskContext.get().partitionId() << 33
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in portions([len(x or "") for x in texts], CHARS_AT_ONCE):
                per_text, hashes, owner, link, times = aligner.align(texts[part])
                ours, theirs = np.divmod(link, aligner.n_theirs)
                twin, n = aligner.twin[ours] == theirs, len(hashes)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"][part],
                        pa.array(row + np.arange(n)),
                        *(pa.array(per_text[:, i]) for i in range(4)),
                        pa.array(hashes, pa.string()),
                        _lists(owner[twin], n, ours[twin], pa.int32()),
                        _lists(owner[twin], n, times[twin], pa.int32()),
                        _lists(owner[~twin], n, link[~twin], pa.int64()),
                        _lists(owner[~twin], n, times[~twin], pa.int32()),
                    ],
                    names,
                )
                row += n

    names = ["doc_id", *(field.split()[0] for field in _ALIGNED.split(", "))]
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    return source.mapInArrow(align, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, {_ALIGNED}")


def twin_counts(found: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """How many texts hold each of our tokens linked to its twin: ``our_id, texts``.

    ``found`` comes from ``aligned``.  Each task counts in one vector.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = np.zeros(len(load(byte_path, piece_path).twin), np.int64)
        for batch in batches:
            texts += np.bincount(batch["twins"].flatten().to_numpy(), minlength=len(texts))
        held = np.flatnonzero(texts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(texts[held])], ["our_id", "texts"])

    partial = found.select("twins").mapInArrow(count, "our_id long, texts long")
    return partial.groupBy("our_id").agg(F.sum("texts").alias("texts"))


def pair_counts(found: DataFrame) -> DataFrame:
    """How many texts hold each other pair linked: ``pair, texts``.  ``found`` comes from ``aligned``."""
    return found.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("texts"))


def link_counts(found: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """All linked pairs of ids: ``our_id, their_id, pair, twin, texts, best``.

    ``texts`` counts the texts that hold the pair linked, and ``best`` tells
    whether no other partner of our id has more.  ``found`` comes from
    ``aligned``; the result is written and can be read several times.
    """
    aligner = load(byte_path, piece_path)
    size = aligner.n_theirs
    # One row for each token of the vocabulary at most.
    pairs = [(i, i * size + int(x)) for i, x in enumerate(aligner.twin) if x >= 0]
    twins = found.sparkSession.createDataFrame(pairs, "our_id long, pair long")
    same = twin_counts(found, byte_path, piece_path).join(twins, "our_id").select("pair", "texts", F.lit(True).alias("twin"))
    counts = stored(same.unionByName(pair_counts(found).withColumn("twin", F.lit(False))), "token-links")
    counts = counts.withColumn("our_id", F.floor(F.col("pair") / size))
    most = counts.groupBy("our_id").agg(F.max("texts").alias("most"))
    return stored(
        counts.join(most, "our_id").select(
            "our_id", (F.col("pair") % size).alias("their_id"), "pair", "twin", "texts",
            (F.col("texts") == F.col("most")).alias("best"),
        ),
        "rated-token-links",
    )


def rated(found: DataFrame, links: DataFrame) -> DataFrame:
    """``found`` with ``count_sum`` and ``n_best``: over all links of a text, their texts and how many are the best.

    ``links`` comes from ``link_counts``.  Links between twins are looked up
    in vectors as long as the vocabulary, all others by a join.
    """
    known = links.filter("twin").select("our_id", "texts", F.col("best").cast("long")).toPandas().to_numpy(np.int64)
    vectors = np.zeros((2, 1 + int(known[:, 0].max(initial=0))), np.int64)
    vectors[:, known[:, 0]] = known[:, 1:].T

    def total(twins: pa.Array, times: pa.Array) -> pa.Array:
        each = vectors[:, twins.flatten().to_numpy()] * times.flatten().to_numpy()
        sums = np.concatenate((np.zeros((2, 1), np.int64), np.cumsum(each, axis=1)), axis=1)
        ends = np.concatenate(([0], np.cumsum(twins.value_lengths().to_numpy())))
        texts, best = sums[:, ends[1:]] - sums[:, ends[:-1]]
        return pa.StructArray.from_arrays([pa.array(texts), pa.array(best)], ["texts", "best"])

    of_twins = F.arrow_udf(total, "texts long, best long")("twins", "twin_times")
    own = found.withColumn("own", of_twins).drop("twins", "twin_times", "pairs", "pair_times")
    each = found.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("pair_times").alias("times"))))
    sums = each.join(links.select("pair", "texts", "best"), "pair").groupBy("row").agg(
        F.sum(F.col("times") * F.col("texts")).alias("texts"), F.sum(F.when(F.col("best"), F.col("times"))).alias("best")
    )
    joined = own.join(sums, "row", "left")
    both = {"count_sum": "texts", "n_best": "best"}
    return joined.select(
        *(own[name] for name in own.columns if name != "own"),
        *((F.col(f"own.{x}") + F.coalesce(sums[x], F.lit(0))).alias(name) for name, x in both.items()),
    )
