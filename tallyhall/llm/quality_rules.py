"""Judge documents by weak rules whose accuracies are estimated from their agreement."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.sources.scratch import staged

_SPACE = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class Rule:
    """Votes for a document if ``value`` is at most ``good``, against it from ``bad`` up, and else abstains.

    ``mistakes`` is how often it is believed to vote against good documents, before any is seen.
    """

    name: str
    value: Column
    good: float
    bad: float
    mistakes: float = 0.002

    def vote(self) -> Column:
        return F.when(self.value <= self.good, 1).when(self.value >= self.bad, -1).otherwise(0)


def default_rules() -> list[Rule]:
    """Rules over the columns that ``text_statistics`` adds; each value is a share or a mean per word."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [
        Rule("long_words", F.col("word_chars") / words, 9, 14),
        Rule("symbols", F.col("n_symbols") / words, 0.02, 0.2),
        Rule("symbol_share", F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)), 0.005, 0.04),
        Rule("repeated_lines", F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)), 0.1, 0.3, 0.05),
        Rule("repeated_words", F.col("n_repeat_words") / words, 0.2, 0.4),
        Rule("exclamations", F.col("n_exclamations") / words, 0.02, 0.2),
    ]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated_window_words(words: Column) -> Column:
    """Words of a list that lie in a run of three words which occurs twice or more in it.

    Each run is its hash and its place. Sorted, equal runs stand side by side.
    """
    hashed = F.transform(
        words, lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("run"), i.cast("long").alias("place"))
    )
    runs = F.sort_array(F.slice(hashed, 1, F.greatest(F.size(words) - 2, F.lit(0))))

    def starts(s: Column) -> Column:
        def repeats(x: Column, i: Column) -> Column:
            same = [F.get(s, k)["run"] == x["run"] for k in (i - 1, i + 1)]
            return F.coalesce(same[0], F.lit(False)) | F.coalesce(same[1], F.lit(False))

        return F.sort_array(F.transform(F.filter(s, repeats), lambda x: x["place"]))

    def words_in(p: Column) -> Column:
        new = F.transform(p, lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(p, i + 1) - x, F.lit(3))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, x: total + x)

    return _let(runs, lambda s: _let(starts(s), words_in))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts over each whole text, one row ``(id, ...)`` per document; a NULL text counts as empty.

    Words are separated by white space. ``word_chars`` are their characters, ``n_symbols``
    those of ``#*$%&|<>`` in the text, ``n_lines`` the lines with a word and ``n_dup_lines``
    those equal to an earlier one, ``n_repeat_words`` the words in runs of three that occur
    more than once; ``n_exclamations`` are its exclamation marks.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, f"[{_SPACE}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    in_words = _let(words, lambda w: F.struct(F.size(w), F.length(F.array_join(w, "")), _repeated_window_words(w)))
    in_lines = _let(lines, lambda x: F.struct(F.size(x), F.size(x) - F.size(F.array_distinct(x))))
    return docs.select(
        F.col(id_col).alias("id"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
        in_words.alias("in_words"),
        in_lines.alias("in_lines"),
    ).select(
        "id",
        F.col("in_words.col1").cast("long").alias("n_words"),
        F.col("in_words.col2").cast("long").alias("word_chars"),
        "n_symbols",
        F.col("in_lines.col2").cast("long").alias("n_dup_lines"),
        F.col("in_words.col3").alias("n_repeat_words"),
        F.col("in_lines.col1").cast("long").alias("n_lines"),
        "n_exclamations",
    )


#: Beliefs before any document is seen: how often a rule votes against, abstains and votes for
#: bad documents, how often it abstains on good ones, and the share of good documents.
_BAD_VOTES, _GOOD_ABSTAINS, _GOOD_SHARE = (0.3, 0.1, 0.6), 0.05, 0.85


def vote_probabilities(patterns: DataFrame, mistakes: list[float], rounds: int = 50) -> DataFrame:
    """Probability that a document is good, for each combination of votes.

    ``patterns`` has ``votes``, a list of 1, -1 or 0 for each rule, and ``n``, how many
    documents have it; there are at most 3 to the number of rules. Expectation
    maximisation alternates between the probability of each pattern, with rules taken as
    independent given the truth, and how often each rule votes which way on good and on
    bad documents: a rule that looks for one fault is accurate when it votes against and
    says little when it does not. The beliefs about the rules, with ``mistakes`` for each,
    weigh as much as the documents, so a rule that finds a fault of its own is not
    outvoted for being alone. A vote against never counts in favour, nor the reverse.
    All rounds run inside one expression over the one row that holds the patterns.
    """
    logit = lambda p: F.log(p / (1 - p))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda sum_, x: sum_ + x)
    good_votes = [(m, _GOOD_ABSTAINS, 1 - m - _GOOD_ABSTAINS) for m in mistakes]
    kinds = [(j, v) for j in range(len(mistakes)) for v in (-1, 0, 1)]

    def probability(model: Column, votes: Column) -> Column:
        evidence = total(F.transform(votes, lambda v, j: F.get(model["evidence"], 3 * j + v + 1)))
        return 1 / (1 + F.exp(-(logit(model["prior"]) + evidence)))

    def improved(model: Column, _: Column) -> Column:
        believed = F.transform("all", lambda x: F.struct(x["votes"].alias("votes"), x["n"].alias("n"), probability(model, x["votes"]).alias("p")))
        return _let(believed, estimates)

    def estimates(seen: Column) -> Column:
        def model(sums: Column) -> Column:
            good, bad = sums["good"], sums["bad"]

            def evidence(j: int, v: int) -> Column:
                voted = lambda share: total(F.transform(seen, lambda x: F.when(F.get(x["votes"], F.lit(j)) == v, share(x)).otherwise(0.0)))
                for_good = voted(lambda x: x["n"] * x["p"]) / good + good_votes[j][v + 1]
                for_bad = voted(lambda x: x["n"] * (1 - x["p"])) / bad + _BAD_VOTES[v + 1]
                found = F.log(for_good / for_bad)
                return {-1: F.least(found, F.lit(0.0)), 0: found * 0, 1: F.greatest(found, F.lit(0.0))}[v]

            prior = (good / (good + bad) + _GOOD_SHARE) / 2
            return F.struct(prior.alias("prior"), F.array(*(evidence(j, v) for j, v in kinds)).alias("evidence"))

        good = total(F.transform(seen, lambda x: x["n"] * x["p"]))
        bad = total(F.transform(seen, lambda x: x["n"] * (1 - x["p"])))
        return _let(F.struct(good.alias("good"), bad.alias("bad")), model)

    first = [0.0 if v == 0 else math.log(good_votes[j][v + 1] / _BAD_VOTES[v + 1]) for j, v in kinds]
    start = F.struct(F.lit(_GOOD_SHARE).alias("prior"), F.array(*map(F.lit, first)).alias("evidence"))
    one_row = patterns.agg(F.sort_array(F.collect_list(F.struct("votes", F.col("n").cast("double").alias("n")))).alias("all"))
    fitted = one_row.withColumn("model", F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, improved))
    return fitted.select("model", F.explode("all").alias("x")).select("x.votes", probability(F.col("model"), F.col("x.votes")).alias("quality"))


def judge_quality(statistics: DataFrame, rules: list[Rule], least_quality: float = 0.5) -> DataFrame:
    """Add the probability ``quality`` that each document is good, and ``good``, whether it reaches ``least_quality``.

    No rule decides alone: each votes or abstains, and votes count by the rule's estimated
    accuracy. ``statistics`` is read twice, once to count the combinations of votes.
    """
    voted = statistics.withColumn("votes", F.array(*(F.coalesce(r.vote(), F.lit(0)) for r in rules)))
    quality = vote_probabilities(voted.groupBy("votes").agg(F.count("*").alias("n")), [r.mistakes for r in rules])
    return voted.join(F.broadcast(quality), "votes").drop("votes").withColumn("good", F.col("quality") >= least_quality)


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics, quality and verdict of every row of ``docs`` by the default rules.

    Rows are judged one by one, so repeated rows and NULL ids give a row each; a text
    without words is judged on counts of 0. Other columns are ignored.
    """
    return judge_quality(staged(text_statistics(docs, id_col, text_col), "statistics"), default_rules())
