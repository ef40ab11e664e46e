"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per text.  The ledger keeps the measurements and
one mask in which bit *i* says that rule *i* failed.  A policy is a named,
versioned set of rules; applying it is one bitwise AND, so changing a policy
or comparing versions never reads the texts again.  ``ablation`` tells, per
rule of a policy, how many texts it rejects and how many it alone rejects.

Everything is built-in column expressions; no Python runs on the executors.

Words are runs of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return.  A null text counts as an empty one: all its
measurements are zero and it fails ``few_words``.  Rows with a null or
repeated id are measured like any other, one ledger row per input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.llm.tables import spare

#: Rule names in bit order, the first is bit 0.  New rules go to the end, so that stored masks stay valid.
RULES = ("few_words", "repeated_words", "symbols", "repeated_lines", "word_length", "capitals")

#: Rules whose failure rejects a text, by version of the policy.
POLICIES = {"base": ("few_words", "repeated_words"), "v1": RULES}

_BLANK = r"[\x20\x09-\x0D]"

#: Room for the position of a window; longer texts sort all their windows as pairs.
_POSITION_BITS = 24


def policy_mask(policy: str) -> int:
    """The bits of the rules in ``policy``."""
    return sum(1 << RULES.index(rule) for rule in POLICIES[policy])


def _from(hashes: Column, position: int) -> Column:
    """The part of an array from a 1-based position on; empty if the array is shorter."""
    return F.slice(hashes, F.lit(position), F.greatest(F.size(hashes) - (position - 1), F.lit(0)))


def _window_hashes(hashes: Column) -> Column:
    """A hash of every run of three words, in text order, from the words' own hashes.

    The last two entries lack a third word and are null or partial, so they are cut off.
    """
    pairs = F.zip_with(hashes, _from(hashes, 2), lambda x, y: F.xxhash64(x, y))
    triples = F.zip_with(pairs, _from(hashes, 3), lambda x, y: F.xxhash64(x, y))
    return F.slice(triples, F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0)))


def _ranked(hashes: Column, positions: Column) -> Column:
    """The windows at ``positions`` as (hash, at) pairs, sorted by hash and then position."""
    return F.sort_array(F.transform(positions, lambda at: F.struct(hashes[at].alias("hash"), at.alias("at"))))


def _packed(hashes: Column) -> Column:
    """Each hash's upper bits and its position in one number, sorted.

    Sorting plain numbers is many times faster than sorting pairs.
    """
    upper = F.lit(-(1 << _POSITION_BITS)).cast("long")
    return F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(upper).bitwiseOR(i.cast("long"))))


def _likely_repeats(packed: Column) -> Column:
    """Positions of all windows that occur twice, and rarely of others: those that share upper bits."""

    def near(x: Column, i: Column) -> Column:
        upper = F.shiftright(x, _POSITION_BITS)
        after = F.shiftright(F.get(packed, i + 1), _POSITION_BITS)
        before = F.shiftright(F.get(packed, i - 1), _POSITION_BITS)
        return upper.eqNullSafe(after) | upper.eqNullSafe(before)

    position = F.lit((1 << _POSITION_BITS) - 1).cast("long")
    return F.transform(F.filter(packed, near), lambda x: x.bitwiseAND(position).cast("int"))


def _repeated_starts(ranked: Column) -> Column:
    """Positions of the windows whose hash occurs at least twice; ``ranked`` is sorted by hash."""

    def repeated(window: Column, i: Column) -> Column:
        after = F.get(ranked, i + 1)["hash"]
        before = F.get(ranked, i - 1)["hash"]
        return window["hash"].eqNullSafe(after) | window["hash"].eqNullSafe(before)

    return F.sort_array(F.transform(F.filter(ranked, repeated), lambda window: window["at"]))


def _covered_words(starts: Column) -> Column:
    """Words covered by three-word windows at the ascending positions ``starts``."""
    steps = F.transform(starts, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3))))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def measure(docs: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``into``: the measurements of each text and its failure bits.

    Fields: ``n_words``, ``word_chars`` (characters in words), ``n_symbols``
    (of ``#*$%&|<>``), ``n_capitals`` (A to Z), ``n_lines`` (lines with a
    word), ``n_dup_lines`` (those equal to an earlier one), ``n_repeat_words``
    (words in a three-word window found at least twice), all bigint, and
    ``failed``, the mask of failed rules.
    """
    names = {x: spare(docs, f"_{x}") for x in ("text", "words", "hashes", "lines", "windows", "packed", "likely", "ranked", "starts", "m")}
    c = {x: F.col(f"`{name}`") for x, name in names.items()}
    step = docs.withColumn(names["text"], F.coalesce(F.col(f"`{text}`"), F.lit("")))
    step = step.withColumn(names["words"], F.array_remove(F.split(c["text"], f"{_BLANK}+"), ""))
    step = step.withColumn(names["hashes"], F.transform(c["words"], lambda word: F.xxhash64(word)))
    step = step.withColumn(
        names["lines"], F.filter(F.split(c["text"], "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    )
    step = step.withColumn(names["windows"], _window_hashes(c["hashes"]))
    # Most short texts repeat no window, which a set of the hashes tells.
    n = F.size(c["windows"])
    repeats = F.size(F.array_distinct(c["windows"])) < n
    step = step.withColumn(names["packed"], F.when(repeats & (n < 1 << _POSITION_BITS), _packed(c["windows"])))
    step = step.withColumn(
        names["likely"],
        F.when(c["packed"].isNotNull(), _likely_repeats(c["packed"])).when(repeats, F.sequence(F.lit(0), n - 1)),
    )
    step = step.withColumn(names["ranked"], F.when(c["likely"].isNotNull(), _ranked(c["windows"], c["likely"])))
    step = step.withColumn(names["starts"], F.when(c["ranked"].isNotNull(), _repeated_starts(c["ranked"])))
    measures = {
        "n_words": F.size(c["words"]),
        "word_chars": F.length(F.array_join(c["words"], "")),
        "n_symbols": F.regexp_count(c["text"], F.lit(r"[#*$%&|<>]")),
        "n_capitals": F.regexp_count(c["text"], F.lit("[A-Z]")),
        "n_lines": F.size(c["lines"]),
        "n_dup_lines": F.size(c["lines"]) - F.size(F.array_distinct(c["lines"])),
        "n_repeat_words": F.when(c["starts"].isNotNull(), _covered_words(c["starts"])).otherwise(0),
    }
    step = step.withColumn(names["m"], F.struct(*(v.cast("long").alias(k) for k, v in measures.items())))
    m = c["m"]
    fails = {
        "few_words": m["n_words"] < 50,
        "repeated_words": 100 * m["n_repeat_words"] > 50 * m["n_words"],
        "symbols": 10 * m["n_symbols"] > m["n_words"],
        "repeated_lines": 100 * m["n_dup_lines"] > 50 * m["n_lines"],
        "word_length": (m["word_chars"] < 3 * m["n_words"]) | (m["word_chars"] > 10 * m["n_words"]),
        "capitals": 100 * m["n_capitals"] > 30 * m["word_chars"],
    }
    failed = F.lit(0).cast("long")
    for bit, rule in enumerate(RULES):
        failed = failed.bitwiseOR(F.when(fails[rule], F.lit(1 << bit)).otherwise(0).cast("long"))
    return step.select(
        *(docs[f"`{name}`"] for name in docs.columns if name != into),
        F.struct(*(m[k].alias(k) for k in measures), failed.alias("failed")).alias(into),
    )


def passes(failed: Column, policy: str = "v1") -> Column:
    """Whether a mask of failed rules satisfies ``policy``."""
    return failed.bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def keep_good(docs: DataFrame, policy: str = "v1", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text satisfies ``policy``, with their columns unchanged."""
    # A filter moves below the columns it needs by repeating their expressions, which here would grow without
    # bound.  A row number that the filter also reads keeps it where it stands.
    ledger, row = spare(docs, "_ledger"), spare(docs, "_row")
    measured = measure(docs, text, ledger).withColumn(row, F.monotonically_increasing_id())
    return measured.filter(passes(F.col(ledger)["failed"], policy) & (F.col(row) >= 0)).drop(ledger, row)


def ablation(ledger: DataFrame, failed: str = "failed", policy: str = "v1") -> DataFrame:
    """Per rule of ``policy``: texts that fail it, and texts that only it rejects.

    ``ledger`` needs just the column of masks.  The masks are counted first,
    so at most ``2 ** len(RULES)`` rows are compared with the rules.  Columns:
    ``rule, n_failed, n_failed_alone``; an empty ledger gives zeros.
    """
    bits = F.col(failed).bitwiseAND(F.lit(policy_mask(policy)).cast("long")).alias("bits")
    masks = ledger.select(bits).groupBy("bits").agg(F.count(F.lit(1)).alias("n"))
    rules = [(rule, 1 << RULES.index(rule)) for rule in POLICIES[policy]]
    sums = masks.agg(
        *(
            F.struct(
                F.lit(rule).alias("rule"),
                F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.lit(bit).cast("long")) != 0, F.col("n"))), F.lit(0))
                .alias("n_failed"),
                F.coalesce(F.sum(F.when(F.col("bits") == bit, F.col("n"))), F.lit(0)).alias("n_failed_alone"),
            ).alias(rule)
            for rule, bit in rules
        )
    )
    return sums.select(F.inline(F.array(*(F.col(rule) for rule, _ in rules))))
