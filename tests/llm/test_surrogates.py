"""Surrogates for names in many forms; all people and numbers are made up for these tests."""

import pytest
from pyspark.sql import functions as F

from reelframe.llm import surrogates

NAMES = [
    "Mary Smith", "José García", "Peter O'Brien", "Anna Maria Schmidt", "John F. Miller", "William Brown", "Jean-Pierre Martin",
    "Juan de la Cruz", "LINDA JONES", "Emma Lloyd-Webber", "Пётр Иванов", "Dr. Watson", "Frau Müller", "Robert McDonald",
]


@pytest.mark.parametrize("name", NAMES)
def test_names_are_found_whole(name):
    assert [place[0] for _, place in surrogates.entities(f"Then {name} said so.")] == [name]


@pytest.mark.parametrize("text", ["1999 2000 2001", "in May Anna went", "the mark of quality", "Paul said so", "Drama Queen"])
def test_other_words_stay(text):
    assert not list(surrogates.entities(text))


def test_a_later_family_name_gets_the_same_surrogate(spark):
    texts = [
        "Anna Maria Schmidt came. Schmidt sat down; then Mrs. Schmidt left. SCHMIDT!", "Mr. Schmidt", None, "", "x" * 100_000 + " Mary Smith",
        "Anna Maria Schmidt came. Schmidt sat down; then Mrs. Schmidt left. SCHMIDT!",
    ]
    docs = spark.createDataFrame([(i, x, "a", "b") for i, x in enumerate(texts)], "doc_id long, text string, kind string, value string")
    new = {r["doc_id"]: r["text"] for r in surrogates.pseudonymise(docs, b"key").collect()}
    given, family = new[0].split(" came")[0].split()
    assert new[0] == f"{given} {family} came. {family} sat down; then Mrs. {family} left. {family.upper()}!" == new[5]
    assert family != "Schmidt" and given.lower() in surrogates.GIVEN["female latin"]
    assert new[1].startswith("Mr. ") and "Schmidt" not in new[1]
    assert new[2] is None and new[3] == "" and new[4].startswith("x" * 100_000) and "Smith" not in new[4]
    assert surrogates.pseudonymise(docs.limit(0), b"key").count() == 0


def test_colliding_surrogates_are_drawn_again(spark):
    # There are only 90 addresses of this form, and all but ten are taken.
    found = spark.range(10, 90).select(F.lit("ip").alias("kind"), F.concat(F.lit("1.1.1."), "id").alias("value"))
    drawn = surrogates.distinct_surrogates(found, b"key").collect()
    assert len({r["surrogate"] for r in drawn}) == 80 and not {r["surrogate"] for r in drawn} & {r["value"] for r in drawn}


def test_spark_passes_on_every_text_with_an_entity(spark):
    texts = spark.createDataFrame([(f"So {name} said",) for name in NAMES], "text string")
    assert texts.filter(F.col("text").rlike(surrogates._MAYBE)).count() == len(NAMES)
