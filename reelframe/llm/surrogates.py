"""Replacing personal data by surrogates of the same kind and look.

E-mail addresses, IP addresses, card, social-security and phone numbers, and
names are found in every text.  Each different entity gets one surrogate from
a keyed hash, so it reads the same wherever it occurs, and nobody without the
key can tell what stood there.  Digits replace digits and letters replace
letters of the same script; card numbers keep a valid check digit, and given
names keep their gender.

Surrogates are then checked over the whole corpus: if two entities drew the
same one, or one that exists as a real entity, all but one draw again.  This
repeats until all are distinct.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.llm.tables import spare, stored

#: Given names by gender and script.
GIVEN = {
    "female latin": (
        "anna maria laura julia emma sophie clara elena sarah alice marta nina mary patricia jennifer linda elizabeth barbara "
        "susan jessica karen lisa nancy margaret sandra ashley emily carmen josefa isabel ana lucía marie nathalie isabelle "
        "catherine monique sabine petra monika ursula claudia katharina"
    ).split(),
    "male latin": (
        "john peter thomas michael david daniel martin paul robert james lucas simon william richard joseph charles "
        "christopher matthew anthony mark steven andrew george kevin brian edward josé antonio manuel francisco juan carlos "
        "luis jean pierre michel philippe alain nicolas hans klaus wolfgang jürgen stefan andreas"
    ).split(),
    "female cyrillic": "анна мария елена ольга наталья ирина светлана татьяна екатерина юлия людмила галина".split(),
    "male cyrillic": "иван пётр сергей дмитрий алексей андрей михаил николай александр владимир виктор юрий".split(),
}
#: Forms of address, which stay as they are.
TITLES = "mr mrs ms miss dr prof herr frau monsieur madame señor señora".split()
_GROUP = {name: group for group, names in GIVEN.items() for name in names}
#: Syllables that surrogate family names are made of.
_SYLLABLES = {"latin": "bar den fel gor han kel lin mor nes pol ram sten tor vel wes".split(), "cyrillic": "бар вел гор дан кол лин мор нес пол рам сто тор".split()}

#: A family name, with what may stand before it or join its parts.
_FAMILY = r"(?:(?:de|del|la|van|von|der|den)[ ])*[^\W\d_a-zà-öø-ÿа-яё](?:[^\W\d_]+|['’][^\W\d_]+)(?:['’-][^\W\d_]{2,})*"
#: Names are looked for only at capitals.
_CAPITAL = r"\b(?=[^\W\d_a-zà-öø-ÿа-яё])"
_ANY_GIVEN = rf"(?i:{'|'.join(_GROUP)})"

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<![\w-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\w-])",
    "phone": r"(?<![\w-])(?:\+\d{1,3}[ .-]?(?:\(0\)[ ]?)?\d{1,2}|0\d)(?:[ .-]\d{2}){4}(?![\w-])|(?<![\w-])(?!(?:(?:1[89]|20)\d\d[ -]){2})(?:\+\d{1,3}[ -]?)?(?:\(\d{2,4}\)|\d{2,4})[ -]\d{3,4}[ -]?\d{3,4}(?![\w-])",
    "name": rf"{_CAPITAL}{_ANY_GIVEN}(?:[ -]{_ANY_GIVEN}(?=[ -])|[ ][^\W\d_]\.)*[ ]{_FAMILY}",
    "titled": rf"{_CAPITAL}(?i:{'|'.join(TITLES)})\.?[ ]{_FAMILY}",
}
_ENTITY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
#: A text without any of these has no entity; most texts end here.
_HINT = re.compile(rf"[0-9@]|{_CAPITAL}(?i:{'|'.join([*_GROUP, *TITLES])})\b")

#: The same for Spark.
_MAYBE = rf"[0-9@]|(?U:\b)(?=[\p{{Lu}}\p{{Lt}}])(?iu:{'|'.join([*_GROUP, *TITLES])})[ .-]"


def entities(text: str | None) -> Iterator[tuple[str, re.Match]]:
    """Kind and place of every entity in a text."""
    if text and _HINT.search(text):
        for found in _ENTITY.finditer(text):
            yield found.lastgroup, found


def family_of(name: str) -> str:
    """The family name in a full or titled name in lower case."""
    words = re.split(r"(?<=[ -])", name)
    while len(words) > 1 and ((word := words[0].strip(" -.")) in _GROUP or word in TITLES or len(word) == 1):
        words.pop(0)
    return "".join(words)


def _check_digit(digits: list[int]) -> int:
    doubled = [d if i % 2 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits))]
    return -sum(doubled) % 10


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The surrogate that ``value``, in lower case, draws at its ``attempt``-th try."""
    seed = hashlib.blake2b(f"{kind}\0{value}\0{attempt}".encode(), key=key, digest_size=16).digest()
    rng = np.random.Generator(np.random.PCG64(int.from_bytes(seed, "little")))
    # After many collisions the form itself is too crowded and may grow.
    longer = attempt // 8
    if kind == "name":
        given = re.split("[ -]", value)[0]
        group = _GROUP[given]
        parts = rng.choice(_SYLLABLES[group.split()[1]], size=min(4, 2 + len(family_of(value)) // 5) + longer)
        return f"{rng.choice(GIVEN[group])} {''.join(parts)}"
    if kind == "titled":
        family = family_of(value)
        script = "cyrillic" if re.search("[а-яё]", family) else "latin"
        return value[: -len(family)] + "".join(rng.choice(_SYLLABLES[script], size=min(4, 2 + len(family) // 5) + longer))
    if kind == "ip":
        octets = [(0, 9), (10, 99), (100, 255)]
        return ".".join(str(rng.integers(*octets[2 if longer else len(part) - 1], endpoint=True)) for part in value.split("."))
    body, tail = (value[: value.rindex(".")], value[value.rindex(".") :]) if kind == "email" else (value, "")
    letters = "abcdefghijklmnopqrstuvwxyz"
    out = [str(rng.integers(1, 10)) if c.isdecimal() else letters[rng.integers(26)] if c.isalpha() else c for c in body]
    if kind == "card":
        places = [i for i, c in enumerate(out) if c.isdecimal()]
        real = [int(c) for c in value if c.isdecimal()]
        if _check_digit(real[:-1]) == real[-1]:
            out[places[-1]] = str(_check_digit([int(out[i]) for i in places[:-1]]))
    return "".join(letters[rng.integers(26)] for _ in range(longer if kind == "email" else 0)) + "".join(out) + tail


def in_case_of(new: str, old: str) -> str:
    """``new`` in the letter case of ``old``: capitals, capitalised words, or character by character."""
    if old.isupper():
        return new.upper()
    if old[:1].isupper() and " " in old:
        return new.title()
    return "".join(c.upper() if i < len(old) and old[i].isupper() else c for i, c in enumerate(new))


def rewritten(text: str, names: dict[tuple[str, str], str]) -> str:
    """``text`` with the surrogates ``names`` (by kind and value in lower case) in place of its entities.

    Where a text gives somebody's full name, the family name alone, or after a
    title, gets the family name of the same surrogate.
    """
    found = list(entities(text))
    families: dict[str, str] = {}
    for wanted in ("name", "titled"):
        for kind, place in found:
            if kind == wanted:
                value = place[0].lower()
                families.setdefault(family_of(value), family_of(names[kind, value]))
    alone = re.compile(rf"{_CAPITAL}(?i:{'|'.join(map(re.escape, sorted(families, key=len, reverse=True)))})\b") if families else None

    def between(part: str) -> str:
        return alone.sub(lambda m: in_case_of(families[m[0].lower()].capitalize(), m[0]), part) if alone else part

    new, at = [], 0
    for kind, place in found:
        value = place[0].lower()
        surrogate_ = names[kind, value]
        if kind == "titled":
            family = family_of(value)
            surrogate_ = value[: -len(family)] + families[family]
        new += [between(text[at : place.start()]), in_case_of(surrogate_, place[0])]
        at = place.end()
    return "".join(new) + between(text[at:])


def distinct_surrogates(found: DataFrame, key: bytes) -> DataFrame:
    """A surrogate for each row of ``found`` (distinct ``kind, value``), none equal to another or to a value."""

    def draw(kinds: pd.Series, values: pd.Series, attempts: pd.Series) -> pd.Series:
        return pd.Series([surrogate(key, *row) for row in zip(kinds, values, attempts.tolist())], dtype=object)

    drawn = F.pandas_udf(draw, "string")("kind", "value", "attempt")
    tried = stored(found.withColumn("attempt", F.lit(0)).withColumn("surrogate", drawn), "surrogates")
    while True:
        # Whoever has held a surrogate longest keeps it.
        holder = tried.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "value")).alias("holder"))
        real = found.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        judged = tried.join(holder, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
        again = (F.col("holder.value") != F.col("value")) | F.col("real").isNotNull()
        judged = stored(judged.select("kind", "value", "attempt", "surrogate", again.alias("again")), "surrogates")
        if judged.filter("again").isEmpty():
            return judged.select("kind", "value", "surrogate")
        redrawn = judged.filter("again").withColumn("attempt", F.col("attempt") + 1).withColumn("surrogate", drawn)
        tried = stored(judged.filter("NOT again").unionByName(redrawn).drop("again"), "surrogates")


def pseudonymise(docs: DataFrame, key: bytes, text: str = "text", changed_only: bool = False) -> DataFrame:
    """``docs`` with every entity in the text replaced by its surrogate under ``key``.

    ``changed_only`` leaves out the rows without entities.  Null and empty
    texts have none.  Equal texts are treated once and come out equal.
    """
    mark, chosen = spare(docs, "_text_key"), spare(docs, "_surrogates")
    body = F.col(f"`{text}`")

    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "value": v} for k, v in sorted({(k, m[0].lower()) for k, m in entities(x)})] for x in texts])

    def rewrite(texts: pd.Series, pairs: pd.Series) -> pd.Series:
        chosen_ = ({(pair["kind"], pair["value"]): pair["surrogate"] for pair in known} for known in pairs)
        return pd.Series([rewritten(old, names) for old, names in zip(texts, chosen_)], dtype=object)

    # Otherwise Spark would look for entities a second time, to leave out empty results early.
    listed = F.pandas_udf(find, "array<struct<kind:string,value:string>>").asNondeterministic()(body)
    texts = docs.filter(body.rlike(_MAYBE))
    found = texts.select(F.sha2(body, 256).alias(mark), listed.alias("found")).select(mark, F.inline("found")).distinct()
    found = stored(found, "entities")
    names = distinct_surrogates(stored(found.select("kind", "value").distinct(), "distinct-entities"), key)
    per_text = found.join(names, ["kind", "value"]).groupBy(mark)
    per_text = stored(per_text.agg(F.collect_list(F.struct("kind", "value", "surrogate")).alias(chosen)), "text-surrogates")
    joined = docs.withColumn(mark, F.sha2(F.coalesce(body, F.lit("")), 256)).join(per_text, mark, "inner" if changed_only else "left")
    nothing = F.array().cast(per_text.schema[chosen].dataType)
    changed = F.pandas_udf(rewrite, "string")(F.coalesce(body, F.lit("")), F.coalesce(F.col(chosen), nothing))
    return joined.withColumn(text, F.when(body.isNotNull(), changed)).select(*(f"`{name}`" for name in docs.columns))
