"""What each member adds to the value of the groups it belongs to, the other members allowed for.

A group's value is explained as a base plus the effects of its members.  The
effects minimise the squared error over all groups plus ``penalty`` times the
sum of the squared effects, so members of few groups stay near zero.

The equations have one unknown per member and are never written out.  The
method of conjugate gradients only needs their product with a vector: sum the
vector over each group's members, then the results over each member's groups.

Groups are dealt out to blocks and members to homes, each of bounded size, and
both stay where they are.  A round sends one number per member and block from
the homes to the blocks and one back, in an order settled at the start, so that
no key travels with them.  A member of very many groups still costs one number
per block.  Numbers are sent with as many bits as the error left calls for.

The rounds end by the error that is left.  The penalty bounds how far an
equation's error can move an effect, so the true error is known to be smaller
than the tolerance.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from reelframe.operators.spread import tasks_for
from reelframe.runtime import checkpoint_dir, remove_own_folder, work_dir

MEMBERSHIPS_PER_BLOCK = 4_000_000
#: After so many rounds the state is stored, so that a lost executor repeats no more than these.
ROUNDS_PER_CHECKPOINT = 8
_PIECE = "block int, home int, members binary, counts binary, totals binary, places binary, value double, groups long"


class _Piece(NamedTuple):
    """The memberships that a block's groups have among one home's members, ordered by member."""

    home: int
    counts: np.ndarray
    places: np.ndarray


class _Home(NamedTuple):
    """Members with their number of groups and total value, and which of them each block knows."""

    members: bytes
    counts: np.ndarray
    totals: np.ndarray
    known: dict[int, np.ndarray]


class _State(NamedTuple):
    """The solution so far of one home's members, and what the last step would change."""

    effect: np.ndarray
    error: np.ndarray
    step: np.ndarray
    change: np.ndarray


class _Sent(NamedTuple):
    """Numbers from a block or a home, as parts of ``top``."""

    source: int
    top: float
    parts: np.ndarray


class _Move(NamedTuple):
    """How far to go along the last step, how much of it to keep in the next, and how exactly to send that."""

    size: float
    turn_by: float
    kind: type


def _packed(values: pa.Array) -> bytes:
    sink = pa.BufferOutputStream()
    batch = pa.record_batch([values], names=["m"])
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pa.ChunkedArray:
    return pa.ipc.open_stream(data).read_all()["m"]


def _codes(values: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Each value's number, and the distinct values in the order of these numbers."""
    encoded = values.dictionary_encode().combine_chunks()
    return encoded.indices.to_numpy(), encoded.dictionary


def _scaled(values: np.ndarray, kind: type) -> tuple[float, np.ndarray]:
    top = float(np.abs(values).max(initial=0.0)) or 1.0
    return top, (values / top).astype(kind)


def _pieces(homes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns a task's groups into a block: one row per home with members in these groups."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        valued = np.concatenate([batch["v"].is_valid().to_numpy(zero_copy_only=False) for batch in batches] or [[True]])
        if valued.all() or not valued.any():
            return
        table = pa.Table.from_batches(batches)
        group, _ = _codes(table["g"])
        order = np.argsort(group[valued], kind="stable")
        known, values = group[valued][order], table["v"].to_numpy()[valued][order]
        member, names = _codes(table.filter(pa.array(~valued))["m"])
        home = (hash_array(names.to_numpy(zero_copy_only=False)) % np.uint64(homes)).astype(np.int64)
        by_home = np.argsort(home, kind="stable")
        rank = np.empty(len(names), np.int64)
        rank[by_home] = np.arange(len(names))

        width = int(group.max()) + 1
        member, group = np.divmod(np.unique(rank[member] * width + group[~valued]), width)
        first = np.searchsorted(known, group)
        times = np.searchsorted(known, group, "right") - first
        places = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
        member = np.repeat(member, times)
        counts = np.bincount(member, minlength=len(names))
        totals = np.bincount(member, values[places], len(names))
        ends = np.concatenate(([0], np.cumsum(counts)))
        edges = np.searchsorted(home[by_home], np.arange(homes + 1))
        shared = values[np.unique(places)]
        about = [float(shared.sum()), len(shared)]
        for i, (a, b) in enumerate(itertools.pairwise(edges)):
            used = a + np.flatnonzero(counts[a:b])
            if len(used):
                row = [
                    TaskContext.get().partitionId(), i, _packed(names.take(pa.array(by_home[used]))),
                    counts[used].astype(np.int32).tobytes(), totals[used].tobytes(),
                    places[ends[a] : ends[b]].astype(np.int32).tobytes(), *about,
                ]
                yield pa.RecordBatch.from_pylist([dict(zip(_PIECE_SCHEMA.names, row))], _PIECE_SCHEMA)
                about = [0.0, 0]

    return deal


_PIECE_SCHEMA = pa.schema([
    ("block", pa.int32()), ("home", pa.int32()), ("members", pa.binary()), ("counts", pa.binary()),
    ("totals", pa.binary()), ("places", pa.binary()), ("value", pa.float64()), ("groups", pa.int64()),
])


def _settle(base: float):
    """Brings together what the blocks say about each home's members."""

    def settle(rows):
        rows = sorted(rows)
        if rows:
            members = [_unpacked(row[1][1]) for row in rows]
            codes, names = _codes(pa.chunked_array([chunk for part in members for chunk in part.chunks]))
            counts = np.bincount(codes, np.concatenate([np.frombuffer(row[1][2], np.int32) for row in rows]))
            totals = np.bincount(codes, np.concatenate([np.frombuffer(row[1][3]) for row in rows]))
            known = np.split(codes.astype(np.int32), np.cumsum([len(part) for part in members])[:-1])
            blocks = [row[1][0] for row in rows]
            yield rows[0][0], _Home(_packed(names), counts, totals - base * counts, dict(zip(blocks, known)))

    return settle


def _moved(home: _Home, last: _State | None, move: _Move, penalty: float):
    """The state after ``move`` with the next step, and this step as it is sent."""
    none = np.zeros(len(home.counts))
    effect, error, step, change = last or _State(none, home.totals, none, none)
    error = error - move.size * change
    # The diagonal of the equations evens out members of few and of many groups.
    top, parts = _scaled(error / (home.counts + penalty) + move.turn_by * step, move.kind)
    return _State(effect + move.size * step, error, parts * np.float64(top), none), top, parts


def _told_apart(rows):
    """The key of a task's rows, its home and state, if there are any, and all others."""
    key, home, state, others = None, None, None, []
    for key, row in rows:
        if isinstance(row, _Home):
            home = row
        elif isinstance(row, _State):
            state = row
        else:
            others.append(row)
    return key, home, state, others


def _send(move: _Move, penalty: float):
    def send(rows):
        key, home, last, _ = _told_apart(rows)
        if home:
            _, top, parts = _moved(home, last, move, penalty)
            for block, known in home.known.items():
                yield block, _Sent(key, top, parts[known])

    return send


def _sum_over_groups(kind: type):
    """Per home, the sums over each member's groups of the sums over each group's members."""

    def answer(rows):
        key, _, _, rows = _told_apart(rows)
        pieces = [row for row in rows if isinstance(row, _Piece)]
        sent = {row.source: row.parts * np.float64(row.top) for row in rows if isinstance(row, _Sent)}
        sums = np.zeros(max((int(piece.places.max()) + 1 for piece in pieces), default=0))
        for piece in pieces:
            sums += np.bincount(piece.places, np.repeat(sent[piece.home], piece.counts), len(sums))
        for piece in pieces:
            starts = np.cumsum(piece.counts) - piece.counts
            yield piece.home, _Sent(key, *_scaled(np.add.reduceat(sums[piece.places], starts), kind))

    return answer


def _receive(move: _Move, penalty: float):
    def receive(rows):
        key, home, last, answers = _told_apart(rows)
        if home:
            state, _, _ = _moved(home, last, move, penalty)
            change = penalty * state.step
            for answer in sorted(answers, key=lambda answer: answer.source):
                change[home.known[answer.source]] += answer.parts * np.float64(answer.top)
            yield key, state._replace(change=change)

    return receive


def _products(penalty: float):
    """What the length of a step and the error after it follow from, without another pass."""

    def products(rows):
        _, home, (_, error, step, change), _ = _told_apart(rows) if (rows := list(rows)) else (0, None, [None] * 4, 0)
        if home:
            scale = home.counts + penalty
            pairs = [(error, error), (error, change), (change, change)]
            yield np.array([step @ change, *(a @ b for a, b in pairs), *((a / scale) @ b for a, b in pairs)])

    return products


def _finish(size: float):
    def finish(rows):
        _, home, state, _ = _told_apart(rows)
        if home:
            yield home.members, home.counts.astype(np.int64).tobytes(), (state.effect + size * state.step).tobytes()

    return finish


def _one_row_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            columns = [_unpacked(row["m"]), np.frombuffer(row["n"], np.int64), np.frombuffer(row["effect"])]
            yield from pa.table(columns, ["m", "n", "effect"]).to_batches(max_chunksize=10_000)


def member_effects(
    members: DataFrame, values: DataFrame, member: str, group: str, value: str, penalty: float, tolerance: float = 5e-4,
    base: float | None = 0.0,
) -> DataFrame:
    """Each member's effect: ``member``, ``group_count``, ``effect``, at most ``tolerance`` from the exact one, and ``base``.

    ``members`` has memberships, of which repeated ones count once.  ``values``
    has one row per group with its value; groups without members and
    memberships of other groups have no influence.  ``base`` is the value of a
    group whose members have no effect; None stands for the groups' mean value.
    """
    spark, penalty = members.sparkSession, float(penalty)
    folder, n = work_dir(spark, "effects"), tasks_for(members, rows_per_task=MEMBERSHIPS_PER_BLOCK)
    checkpoint_dir(spark)

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def together(task, *parts: RDD, stay: bool = True) -> RDD:
        """Runs ``task`` on rows that lie in the same place already; its own rows ``stay`` there or go by their keys."""
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.union(part)
        rows = rows.mapPartitions(task, preservesPartitioning=stay)
        return rows if stay else rows.partitionBy(n)

    links = members.select(F.col(group).alias("g"), F.col(member).alias("m")).dropna()
    valued = values.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).dropna()
    rows = links.unionByName(valued, allowMissingColumns=True).repartition(n, "g")
    pieces = kept(rows.mapInArrow(_pieces(n), _PIECE), "pieces")
    if base is None:
        base = pieces.agg(F.sum("value") / F.sum("groups")).first()[0] or 0.0

    blocks = pieces.select("block", "home", "counts", "places").rdd.map(
        lambda row: (row[0], _Piece(row[1], np.frombuffer(row[2], np.int32), np.frombuffer(row[3], np.int32)))
    )
    blocks = blocks.partitionBy(n).persist(StorageLevel.MEMORY_AND_DISK)
    told = pieces.select("home", "block", "members", "counts", "totals").rdd.map(lambda row: (row[0], tuple(row[1:])))
    homes = together(_settle(base), told.partitionBy(n)).persist(StorageLevel.MEMORY_AND_DISK)

    enough = tolerance * penalty
    left = homes.map(lambda row: float(row[1].totals @ row[1].totals)).sum() ** 0.5
    size, turn_by, state = 0.0, 0.0, []
    for turn in itertools.count(1):
        # Rounding may leave no more than a small part of the error that is allowed.
        kind = next((k for k in (np.float16, np.float32) if 16 * np.finfo(k).eps * left <= enough), np.float64)
        move = _Move(size, turn_by, kind)
        sent = together(_send(move, penalty), homes, *state, stay=False)
        answers = together(_sum_over_groups(kind), blocks, sent, stay=False)
        tried = together(_receive(move, penalty), homes, *state, answers).persist(StorageLevel.MEMORY_AND_DISK)
        if turn % ROUNDS_PER_CHECKPOINT == 0:
            tried.checkpoint()
        along, ee, ec, cc, ee_s, ec_s, cc_s = map(float, together(_products(penalty), homes, tried).fold(np.zeros(7), add))
        for old in state:
            old.unpersist()
        state = [tried]
        size = ee_s / along if along else 0.0
        left = max(0.0, ee - 2 * size * ec + size**2 * cc) ** 0.5
        turn_by = max(0.0, ee_s - 2 * size * ec_s + size**2 * cc_s) / ee_s if ee_s else 0.0
        if left <= enough:
            break

    found = spark.createDataFrame(together(_finish(size), homes, tried), "m binary, n binary, effect binary", verifySchema=False)
    schema = StructType().add("m", links.schema["m"].dataType).add("n", LongType()).add("effect", DoubleType())
    effects = kept(found.mapInArrow(_one_row_each, schema), "effects")
    for stored in (blocks, homes, tried):
        stored.unpersist()
    remove_own_folder(spark, f"{folder}/pieces")
    return effects.select(
        F.col("m").alias(member), F.col("n").alias("group_count"), "effect", F.lit(float(base)).alias("base")
    )
