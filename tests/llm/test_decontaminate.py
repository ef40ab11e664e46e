"""Leaked passages against plain edit distances, on invented words and edits."""

import numpy as np
import pytest

from reelframe.llm import decontaminate

RNG = np.random.default_rng(11)


def words(count):
    return " ".join("".join(RNG.choice(list("aabcdeeefghiilmnoorsttuvy"), RNG.integers(2, 9))) for _ in range(count))


def edited(text, share):
    """``text`` with that share of its characters replaced, doubled by another one, or left out."""
    letters = list(text)
    for place in sorted(RNG.choice(len(letters), int(share * len(letters)), replace=False), reverse=True):
        new = chr(97 + RNG.integers(26))
        letters[place : place + 1] = [[new], [new, letters[place]], []][RNG.integers(3)]
    return "".join(letters)


def plain_distance(passage, text):
    row, best = list(range(len(passage) + 1)), len(passage)
    for c in text:
        new = [0]
        for i, x in enumerate(passage):
            new.append(min(new[i] + 1, row[i + 1] + 1, row[i] + (x != c)))
        row, best = new, min(best, new[-1])
    return best


def test_edit_distances_equal_the_plain_table():
    passages = [bytes(RNG.integers(97, 100, n).tolist()) for n in (1, 5, 63, 64, 65, 130)]
    which = RNG.integers(0, len(passages), 40)
    texts = [bytes(RNG.integers(97, 100, n).tolist()) for n in RNG.integers(0, 200, 40)]
    expected = [plain_distance(passages[n], text) for n, text in zip(which, texts)]
    assert decontaminate.edit_distances(passages, which, texts).tolist() == expected


@pytest.mark.parametrize("share, least", [(0, 1), (0.05, 0.97), (0.1, 0.95), (0.15, 0.9)])
def test_edited_passages_are_found(share, least):
    passages = [words(40) for _ in range(120)]
    texts = [f"{words(n % 9)} {edited(passage, share)} {words(5)}" for n, passage in enumerate(passages)]
    found = decontaminate.Passages(list(enumerate(passages))).search([decontaminate.plain(x) for x in texts])
    assert np.mean([n in x for n, x in enumerate(found)]) >= least
    assert not any(set(x) - {n} for n, x in enumerate(found))


def test_passages_of_any_length(spark):
    passages = ["so be it", "the quick brown fox", "a stitch in time may save nine", words(900), "語" * 60, "..."]
    texts = [f"Well, {x.upper()}! {words(8)}" for x in passages] + ["so be its", "", None, words(3000) + passages[3] + words(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.contaminated(docs, benchmark).collect()}
    assert found == {(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (9, 3)}


def test_clashing_columns_and_empty_tables(spark):
    passage = words(30)
    docs = spark.createDataFrame([(passage, "x", 1), ("plain", "y", 2)], "text string, found string, item_id long")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert decontaminate.without_leaks(docs, benchmark).collect() == [("plain", "y", 2)]
    assert decontaminate.without_leaks(docs.limit(0), benchmark).columns == docs.columns
    assert decontaminate.without_leaks(docs.limit(0), benchmark).count() == 0
    assert decontaminate.without_leaks(docs, benchmark.limit(0)).count() == 2
