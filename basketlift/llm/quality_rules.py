"""Document quality by weak supervision: simple rules vote, and their accuracies are
estimated from how they agree.

Each rule calls a document good or bad, or abstains. Nothing says beforehand how far
a rule can be trusted. Expectation maximisation finds, for each rule, how often it
casts each vote on good and on bad documents, together with the share of good ones.
These give every document the probability that it is good, so that one doubtful vote
does not reject a document, and two weak ones together can.

Everything here is DataFrame expressions. The estimation works on the counts of
distinct vote patterns, of which there are at most 3 to the number of rules.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlift.llm.skew import checked_broadcast_join
from basketlift.llm.words import word_array
from basketlift.session import stored

WINDOW = 5
PASSES = 40
VOTES = (-1, 0, 1)


@dataclass(frozen=True)
class Rule:
    """Conditions over the measures of ``measured``; where neither holds, the rule abstains."""

    name: str
    good: str
    bad: str


RULES = (
    Rule("word_length", "word_chars between 3.5 * n_words and 7 * n_words", "word_chars not between 2.5 * n_words and 12 * n_words"),
    Rule("letters", "n_letters_digits > 0.95 * word_chars", "n_letters_digits < 0.9 * word_chars"),
    Rule("symbols", "n_symbols = 0", "n_symbols > 0.1 * n_words"),
    Rule("capitals", "n_capitals < 0.1 * word_chars", "n_capitals > 0.3 * word_chars"),
    Rule("repeated_words", "n_repeat_words < 0.05 * n_words", "n_repeat_words > 0.2 * n_words"),
    Rule("repeated_lines", "n_dup_lines = 0", "n_dup_lines > 0.3 * n_lines"),
    Rule("distinct_words", "n_distinct > 0.5 * n_words", "n_distinct < 0.2 * sqrt(n_words) * least(sqrt(n_words), 20)"),
    Rule("sentences", "n_stops between 0.02 * n_words and 0.3 * n_words", "n_stops < 0.003 * n_words or n_stops > 0.6 * n_words"),
)


def only(text: Column, characters: str) -> Column:
    """How many of these characters a text has."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add to each row the figures that the rules use, all long.

    n_words; word_chars, the characters in words; n_letters_digits; n_symbols; n_capitals; n_stops;
    n_lines with a word and n_dup_lines equal to an earlier one; n_distinct words;
    n_repeat_words, the words in runs of five that occur twice or more in the text. A
    null text counts as empty. Columns of these names in ``docs`` are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.withColumns({"_words": word_array(F.col(text_col)), "_lines": lines})
    n_words = F.size("_words")
    runs = F.when(
        n_words >= WINDOW,
        F.transform(F.sequence(F.lit(0), n_words - WINDOW), lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)])),
    )
    rows = rows.withColumns(
        {
            "n_words": n_words.cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_letters_digits": only(text, r"\p{L}\p{M}\p{N}"),
            "n_symbols": only(text, r"#*$%&|<>"),
            "n_capitals": only(text, r"\p{Lu}"),
            "n_stops": only(text, ".?!。！？"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_distinct": F.size(F.array_distinct("_words")).cast("long"),
            "_runs": runs,
        }
    ).drop("_words", "_lines")
    repeats = F.size(F.array_distinct("_runs")) < F.size("_runs")
    in_order = F.when(repeats, F.sort_array(F.transform("_runs", lambda run, i: F.struct(run.alias("run"), i.alias("at")))))
    rows = rows.withColumn("_runs", in_order)
    pairs = F.zip_with(
        F.slice("_runs", 1, F.size("_runs") - 1),
        F.slice("_runs", 2, F.size("_runs") - 1),
        lambda a, b: F.when(a["run"] == b["run"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>")),
    )
    covered = F.flatten(F.transform(F.array_distinct(F.flatten(pairs)), lambda at: F.sequence(at, at + WINDOW - 1)))
    covered = F.when(F.col("_runs").isNotNull(), F.size(F.array_distinct(covered))).otherwise(0)
    return rows.withColumn("n_repeat_words", covered.cast("long")).drop("_runs")


def vote(rule: Rule) -> Column:
    return F.when(F.expr(rule.bad), -1).when(F.expr(rule.good), 1).otherwise(0)


def probability(names: list[str], weights: dict[str, dict[int, float]], prior: float) -> Column:
    """The probability of good, from the log-odds of each rule's vote."""
    odds = F.lit(prior)
    for name in names:
        odds = odds + F.when(F.col(name) == 1, weights[name][1]).when(F.col(name) == -1, weights[name][-1]).otherwise(weights[name][0])
    return 1 / (1 + F.exp(-odds))


def estimated(patterns: DataFrame, names: list[str]) -> tuple[dict[str, dict[int, float]], float]:
    """Log-odds of each vote of each rule, and of good documents at large.

    ``patterns`` has a column for each rule and the count of documents in ``n``. Each
    pass is one aggregation. The first takes a document for good if no rule objects.
    """
    good = F.when(F.array_contains(F.array(*names), -1), 0.1).otherwise(0.9)
    weights, prior, last = {}, 0.0, None
    for _ in range(PASSES):
        sums = [F.sum(F.col("n") * good).alias("good"), F.sum("n").alias("all")]
        for name in names:
            for v in VOTES:
                hit = F.when(F.col(name) == v, F.col("n")).otherwise(0)
                sums += [F.sum(hit * good).alias(f"{name}:{v}:good"), F.sum(hit).alias(f"{name}:{v}:all")]
        row = patterns.agg(*sums).first().asDict()
        n_good, n_all = row["good"] or 0.0, row["all"] or 0
        prior = math.log((n_good + 1) / (n_all - n_good + 1))
        for name in names:
            weights[name] = {}
            for v in VOTES:
                on_good, both = row[f"{name}:{v}:good"] or 0.0, row[f"{name}:{v}:all"] or 0
                weights[name][v] = math.log((on_good + 1) / (n_good + 3)) - math.log((both - on_good + 1) / (n_all - n_good + 3))
        good = probability(names, weights, prior)
        if last is not None and abs(n_good - last) <= 1e-6 * n_all:
            break
        last = n_good
    return weights, prior


def judged(measures: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add a column for each rule's vote (1 good, -1 bad, 0 abstains), p_good (double),
    base_failed (fewer than 10 words, or over a fifth of them in repeated runs) and
    kept: not base_failed, and at least as likely good as bad.

    ``measures``: a stored table with the columns of ``measured``. An empty table gives
    an empty result.
    """
    names = [rule.name for rule in rules]
    votes = measures.withColumns({rule.name: vote(rule) for rule in rules})
    weights, prior = estimated(stored(votes.groupBy(*names).agg(F.count("*").alias("n")).coalesce(1), "votes"), names)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return votes.withColumns({"p_good": probability(names, weights, prior), "base_failed": failed}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5)
    )


def document_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures and verdict for each row of ``docs``: doc_id, text_key (a hash of the
    text, which tells rows apart that repeat an id) and the columns of ``measured`` and
    ``judged``. A null or blank text fails; a null id is judged like any other."""
    text = F.col(text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    return judged(stored(measured(rows).drop("text"), "measures"))


def good_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns."""
    keys = [F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.xxhash64(F.col(text_col))]
    verdicts = document_quality(docs, id_col, text_col).where("not kept")
    bad = stored(verdicts.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_id"), F.col("text_key").alias("_text")).distinct(), "rejected")
    return checked_broadcast_join(docs.withColumns({"_id": keys[0], "_text": keys[1]}), bad, ["_id", "_text"], "left_anti").drop("_id", "_text")
