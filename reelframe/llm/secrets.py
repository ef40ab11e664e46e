"""Finding credentials in texts: a wide pattern, then a random forest that removes false positives.

Every run of at least 16 key characters with a digit in it is a candidate, and
so is whatever is assigned to a credential's name, such as ``password = "..."``,
stands in an element of such a name or before the host of an address, at any
length and with any characters.  Most are no secrets: identifiers, card
numbers, checksums, file names, variables.  A random forest decides by the candidate's length, how its characters alternate,
how much of it dictionary words cover, whether it stands in a path, and the
words around it.

The forest learns from labelled findings.  Where a team has none yet,
``known_findings`` labels the candidates whose nature is certain: keys in a
provider's own format or assigned to a credential's name are secrets; numbers,
UUIDs, named checksums and references to variables are not.  These keep their
label, so the forest decides only about the rest.

Everything runs as built-in expressions and Spark's own machine learning; no
Python runs on the executors.  Candidates are found per different text, so
copies of a text cost one evaluation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.llm.tables import spare, stored

#: A credential's name, alone or within a longer one.
_NAME = (
    r"(?i:token|secret|passw(?:or)?d|(?<=[_-])pass(?![a-z])|passphrase|pwd|(?:api|access|private).?key|credentials?|auth(?!or)|bearer)"
    r"(?:[_A-Z0-9-][\w-]*+)?"
)
#: From the start of the name up to the value assigned to it.  Most words end here, since no sign of assignment follows.
_ASSIGNED = (
    r"(?<![\w-])(?=[\w-]++[\"'`\]]{0,2}[ \t]*+[:=])[\w-]*?" + _NAME + r"[\"'`\]]{0,2}[ \t]*+[:=]{1,2}>?[ \t]*+"
)
#: Formats of well-known providers' keys: cloud access keys, code hosts, payment and chat services, signed web tokens.
_PROVIDERS = (
    r"A(?:KIA|SIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|sk_live_[A-Za-z0-9]{16,}|xox[abpr]-[A-Za-z0-9-]{10,}"
    r"|AIza[A-Za-z0-9_-]{35}|eyJ[A-Za-z0-9_-]{10,}"
)
PROVIDER_KEY = f"^(?:{_PROVIDERS})$"
#: What leads to a value, and the forms that the value can have there, each behind its opening quote, if any.  Quoted values
#: go to the closing quote, others to the next white space.  Then come elements named like a credential, passwords in
#: addresses, and keys that nothing leads to, with "=" only as padding.
_FORMS = {
    _ASSIGNED: [
        *((quote, rf"(?=[^{quote}])[^{quote}\\\r\n]*+(?:\\.[^{quote}\\\r\n]*+)*+(?={quote})") for quote in "\"'`"),
        ("[\"'`]?", r"(?![:=>\"'`])\S*[^\s,;\"'`]"),
    ],
    rf"<(?=[^<>]*+>)[\w:.-]*?{_NAME}(?:\s[^<>]*+)?>\s*+": [("", r"[^<>\s](?:[^<>]*[^<>\s])?(?=\s*+</)")],
    r"://[^\s:/@\"'<>]*+:": [("", r"[^\s/@\"'<>]++(?=@)")],
    r"(?<![\w+/-])": [
        ("", rf"(?:{_PROVIDERS})(?![\w+/-])"),
        ("", r"(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+(?:={1,2}+(?=[\"'`]?(?:[\s,;.)\]}<]|$)))?+"),
    ],
}
CANDIDATE = "|".join(f"({lead})(?:{'|'.join(f'({quote})({value})' for quote, value in forms)})" for lead, forms in _FORMS.items())
#: What stands before a value in quotes, an element or an address, and before one that is assigned in any way.
_ENCLOSED = "(?:" + "|".join([_ASSIGNED + "[\"'`]", *[*_FORMS][1:3]]) + ")$"
_LED_TO = _ASSIGNED + "[\"'`]?$"
#: Set around every candidate while a text is taken apart; no exchanged text has this character.
_EDGE = "\ufdd0"
REDACTED = "<SECRET>"

#: Upper bound of the labelled findings that the forest is fitted on.
MAX_LABELLED = 20_000

_CREDENTIAL = r"(?i)(token|secret|passw(or)?d|pwd|api.?key|access.?key|credential|auth|bearer)"
_CHECKSUM = r"(?i)(commit|revision|checksum|digest|sha-?\d*|md5|uuid|isbn|order|invoice|card|phone)"

#: Words that identifiers and file names are made of.
DICTIONARY = (
    "access account action admin application backup build cache chapter class client cloud config content count "
    "data database default demo design document download edition engine error event example feature file final "
    "format frame group guide header image index input item label layout library license list local login main "
    "manager market media memory message method model module month network number object option order output page "
    "package panel photo picture placeholder plugin policy post product profile project public release report "
    "request result sample schema screen script search section server service session setting source standard "
    "start state status store string style summary system table target task template test text theme thread time "
    "title type update upload user value version video view website window world year"
).split()

FEATURES = ("length", "changes", "digits", "capitals", "covered", "in_path", "credential_near", "checksum_near")


def _share(value: Column, pattern: str) -> Column:
    return F.regexp_count(value, F.lit(pattern)) / F.length(value)


def taken_apart(text: Column) -> Column:
    """A text as an array in which every second item, from the second one on, is a candidate."""
    leads, values, group = "", "", 0
    for forms in _FORMS.values():
        group += 1
        leads += f"${group}"
        for _ in forms:
            leads, values, group = f"{leads}${group + 1}", f"{values}${group + 2}", group + 2
    # Groups of the forms that didn't match are empty.
    marked = leads + _EDGE + values + _EDGE
    return F.split(F.regexp_replace(text, CANDIDATE, marked), _EDGE, -1)


def has_candidates(text: Column) -> Column:
    """Whether a text has any candidate; false for a null text.

    All forms need a digit, a sign of assignment or address, an underscore or
    a provider's mark, and looking for those first spares prose the long pattern.
    """
    marks = (text.contains(mark) for mark in ("AKIA", "ASIA", "xox", "AIza", "eyJ", "<"))
    maybe = reduce(lambda a, b: a | b, marks, text.rlike("[0-9:=_]"))
    return F.coalesce(maybe & text.rlike(CANDIDATE), F.lit(False))


def candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """All candidates of the different texts, with their features.

    Columns: ``text_key`` (hash of the text), ``number`` (from 0), ``start``
    (characters before it), ``value``, ``before`` and ``after`` (context),
    ``enclosed`` and ``assigned`` (whether it stands where a credential's value
    does, in quotes or the like, or at all), and ``FEATURES``.  Null and empty texts have none.
    """
    body = F.col(f"`{text}`")
    texts = docs.filter(has_candidates(body)).select(F.sha2(body, 256).alias("text_key"), body.alias("body"))
    split = texts.dropDuplicates(["text_key"]).select("text_key", taken_apart(F.col("body")).alias("parts"))

    def piece(i: Column) -> Column:
        before, value = F.get("parts", 2 * i), F.get("parts", 2 * i + 1)
        return F.struct(
            value.alias("value"),
            F.length(before).cast("long").alias("gap"),
            F.right(F.concat(F.when(i > 0, F.get("parts", 2 * i - 1)).otherwise(""), before), F.lit(40)).alias("before"),
            F.left(F.get("parts", 2 * i + 2), F.lit(40)).alias("after"),
            before.rlike(_ENCLOSED).alias("enclosed"),
            before.rlike(_LED_TO).alias("assigned"),
        )

    count = F.floor(F.size("parts") / 2)
    numbers = F.when(count > 0, F.sequence(F.lit(0), (count - 1).cast("int"))).otherwise(F.array().cast("array<int>"))
    rows = split.select("text_key", F.posexplode(F.transform(numbers, piece)).alias("number", "piece")).select("text_key", "number", "piece.*")
    so_far = Window.partitionBy("text_key").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    start = F.sum(F.col("gap") + F.length("value")).over(so_far) - F.length("value")
    value = F.col("value")
    near = F.concat_ws(" ", "before", "after")
    features = {
        "length": F.length(value),
        "changes": _share(value, r"(?<=[a-z])[A-Z0-9]|(?<=[A-Z])[a-z0-9]|(?<=[0-9])[A-Za-z]"),
        "digits": _share(value, "[0-9]"),
        "capitals": _share(value, "[A-Z]"),
        "covered": 1 - F.length(F.regexp_replace(F.lower(value), "|".join(DICTIONARY), "")) / F.length(value),
        "in_path": (value.contains("/") & ~value.endswith("=")) | F.col("before").rlike(r"[/\\.@]\S*$"),
        "credential_near": F.col("before").rlike(_CREDENTIAL),
        "checksum_near": near.rlike(_CHECKSUM),
    }
    return rows.select(
        "text_key", "number", start.alias("start"), "value", "before", "after", "enclosed", "assigned",
        *(features[name].cast("double").alias(name) for name in FEATURES),
    )


def _certain() -> Column:
    """1 for certain secrets, 0 for certainly harmless candidates, null for all others."""
    value, before, enclosed = F.col("value"), F.col("before"), F.col("enclosed")
    # Words without quotes may be prose or variables, so only those with a digit are certain.
    assigned = enclosed | (F.col("assigned") & value.rlike("[0-9]"))
    reference = value.rlike(r"^((?i:null|none|nil|true|false|undefined|string|str)|[$%]?[{<(].*[)>}]|\$\w+|\*+)$")
    name = value.rlike(_NAME + "$") & F.col("after").rlike(r"^[\"'`\]]{0,2}[ \t]*[:=]")
    call = ~enclosed & value.rlike(r"^[A-Za-z_][\w.]*[(\[].*[)\]]$")
    harmless = value.rlike(r"^([0-9_+/=-]+|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})$")
    named = before.rlike(_CHECKSUM + r"""["']?\s*[:=#]?\s*["']?$""")
    return F.when(value.rlike(PROVIDER_KEY), 1).when(reference | call | name, 0).when(assigned, 1).when(harmless | named, 0)


def known_findings(found: DataFrame) -> DataFrame:
    """The candidates whose nature is certain, with ``is_secret`` 1 or 0."""
    return found.withColumn("is_secret", _certain()).filter("is_secret IS NOT NULL")


def judge(found: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``found`` (see ``candidates``) with ``score``, the forest's share of votes for a secret.

    ``labelled`` has ``FEATURES`` and ``is_secret``; by default it is
    ``known_findings``, which then keep their label as score.  At most about
    ``MAX_LABELLED`` of its rows are used.
    If it lacks secrets or harmless findings there is nothing to tell apart,
    and every candidate gets the score of the kind that is there (0 if none).
    """
    certain = F.lit(None) if labelled is not None else _certain()
    labelled = known_findings(found) if labelled is None else labelled
    counts = {row["is_secret"]: row["count"] for row in labelled.groupBy("is_secret").count().collect()}
    if len(counts) < 2:
        return found.withColumn("score", F.lit(float(max(counts, default=0))))
    total = sum(counts.values())
    some = labelled.select(*FEATURES, F.col("is_secret").cast("double").alias("label"))
    if total > MAX_LABELLED:
        some = some.sample(MAX_LABELLED / total, seed=7)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=24, maxDepth=6, seed=7, featureSubsetStrategy="sqrt")
    model = forest.fit(assembler.transform(some))
    scored = model.transform(assembler.transform(found))
    score = F.coalesce(certain.cast("double"), vector_to_array("probability")[1])
    return scored.withColumn("score", score).select(*found.columns, "score")


def findings(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", labelled: DataFrame | None = None) -> DataFrame:
    """Every candidate in every row: ``doc_id, start, value, score, is_secret``."""
    judged = stored(judge(stored(candidates(docs, text), "secret-candidates"), labelled), "secret-scores")
    body = F.col(f"`{text}`")
    rows = docs.filter(has_candidates(body)).select(F.col(f"`{doc_id}`").alias("doc_id"), F.sha2(body, 256).alias("text_key"))
    return rows.join(judged, "text_key").select("doc_id", "start", "value", "score", (F.col("score") >= 0.5).alias("is_secret"))


def redact(docs: DataFrame, text: str = "text", labelled: DataFrame | None = None) -> DataFrame:
    """``docs`` with every secret in the text replaced by ``REDACTED``; rows and other columns stay as they are."""
    judged = judge(stored(candidates(docs, text), "secret-candidates"), labelled)
    secrets = judged.filter("score >= 0.5").groupBy("text_key").agg(F.collect_set("number").alias("numbers"))
    secrets = stored(secrets, "secret-places")
    key, numbers = spare(docs, "_text_key"), spare(docs, "_numbers")
    body, bad = F.col(f"`{text}`"), F.col(numbers)
    has = has_candidates(body)
    marked = docs.filter(has).withColumn(key, F.sha2(body, 256)).join(
        secrets.select(F.col("text_key").alias(key), F.col("numbers").alias(numbers)), key, "left"
    )
    kept = F.transform(taken_apart(body), lambda part, i: F.when((i % 2 == 1) & F.array_contains(bad, F.floor(i / 2).cast("int")), REDACTED).otherwise(part))
    joined = F.array_join(kept, "")
    clean = marked.withColumn(text, F.when(bad.isNull(), body).otherwise(joined))
    return docs.filter(~has).unionByName(clean.select(*(f"`{name}`" for name in docs.columns)))
