"""Quality filtering by weak supervision.

Several rules each vote a text good or bad, or abstain. Expectation-maximisation over the vote
patterns of the whole corpus estimates how far each rule can be trusted on good and on bad
texts, without any labels; a text stays when its posterior probability of being good is high
enough. One failing rule alone therefore does not drop a text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.tables import let, read_table, stored

SPACE = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

# A rule votes bad above its first bound, good up to its second, and abstains otherwise. Rules
# that look for one kind of damage never vote good: finding none of it says little.
RULES = (
    ("symbols_per_word", 0.10, None),
    ("duplicate_line_share", 0.50, None),
    ("capital_share", 0.30, None),
    ("stutter_share", 0.15, None),
    ("word_length_offset", 3.0, 0.5),
)
TYPICAL_WORD_LENGTH = 5.2


def _repeated_window_words(words: Column) -> Column:
    """Words that lie in a window of WINDOW words found twice or more in ``words``."""

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def repeated_starts(ranked: Column) -> Column:
        same = lambda row, i: F.coalesce(F.get(ranked, i)["hash"] == row["hash"], F.lit(False))
        marked = F.transform(ranked, lambda row, i: F.when(
            F.when(i > 0, same(row, i - 1)).otherwise(False) | same(row, i + 1), row["at"]))
        return F.array_sort(F.filter(marked, lambda at: at.isNotNull()))

    def count(hashes: Column) -> Column:
        ranked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(let(ranked, repeated_starts), covered))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(windows, count))


def text_stats(text: Column) -> Column:
    """Counts of a text as a struct: n_words, word_chars, n_symbols, n_lines (lines with a
    word), n_dup_lines, n_repeat_words, n_stutters (words equal to the one before) and
    n_capitals (A-Z). A null text counts as empty."""
    filled = F.coalesce(text, F.lit(""))

    def of(words: Column, lines: Column, whole: Column) -> Column:
        count = lambda value: value.cast("long")
        without = lambda drop: F.char_length(F.translate(whole, drop, ""))
        return F.struct(
            count(F.size(words)).alias("n_words"),
            count(without(" \t\n\x0b\f\r")).alias("word_chars"),
            count(F.char_length(whole) - without(SYMBOLS)).alias("n_symbols"),
            count(F.size(lines)).alias("n_lines"),
            count(F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
            count(_repeated_window_words(words)).alias("n_repeat_words"),
            count(F.size(F.filter(words, lambda w, i: F.when(i > 0, F.get(words, i - 1) == w).otherwise(False)))).alias("n_stutters"),
            count(F.char_length(whole) - without("ABCDEFGHIJKLMNOPQRSTUVWXYZ")).alias("n_capitals"),
        )

    words = lambda whole: F.filter(F.split(whole, SPACE), lambda w: w != "")
    lines = lambda whole: F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    return let(filled, lambda whole: let(words(whole), lambda w: let(lines(whole), lambda x: of(w, x, whole))))


def base_failed(stats: Column) -> Column:
    """Too short to judge, or more than a fifth of its words in repeated passages."""
    return (stats["n_words"] < 10) | (100 * stats["n_repeat_words"] > 20 * stats["n_words"])


def votes(stats: Column) -> Column:
    """One vote per rule of RULES: 1 good, -1 bad, 0 abstains. Texts without words get 0s."""
    n_words, chars = stats["n_words"], F.greatest(stats["word_chars"], F.lit(1))
    measures = {
        "symbols_per_word": stats["n_symbols"] / n_words,
        "duplicate_line_share": stats["n_dup_lines"] / stats["n_lines"],
        "word_length_offset": F.abs(stats["word_chars"] / n_words - TYPICAL_WORD_LENGTH),
        "capital_share": stats["n_capitals"] / chars,
        "stutter_share": stats["n_stutters"] / n_words,
    }

    def vote(value: Column, bad: float, good: float | None) -> Column:
        against = F.when(value > bad, -1)
        return (against if good is None else against.when(value <= good, 1)).otherwise(0)

    return F.when(n_words == 0, F.array(*[F.lit(0)] * len(RULES))).otherwise(
        F.array(*[vote(measures[name], bad, good) for name, bad, good in RULES]))


@dataclass(frozen=True)
class VoteModel:
    """Share of good texts, and per rule how likely each vote (-1, 0, 1) is on a good and on a
    bad text."""

    good_share: float
    on_good: tuple[dict[int, float], ...]
    on_bad: tuple[dict[int, float], ...]

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def log_odds(self, rule: int, vote: int) -> float:
        return math.log(self.on_good[rule][vote] / self.on_bad[rule][vote])

    def posterior(self, vote_array: Column) -> Column:
        """Probability that a text with these votes is good."""
        total = F.lit(self.prior_log_odds())
        for rule in range(len(self.on_good)):
            vote = vote_array[rule]
            total = total + F.when(vote > 0, self.log_odds(rule, 1)).when(vote < 0, self.log_odds(rule, -1)).otherwise(
                self.log_odds(rule, 0))
        return 1 / (1 + F.exp(-total))


# Before any text is seen: nine of ten texts are good; a rule votes against 2 in 1000 of the
# good and 3 in 10 of the bad ones. These beliefs weigh as much as IMAGINED texts.
EXPECTED_GOOD_SHARE = 0.9
EXPECTED_ON_GOOD = {-1: 0.002, 0: 0.498, 1: 0.5}
EXPECTED_ON_BAD = {-1: 0.3, 0: 0.5, 1: 0.2}
IMAGINED = 10.0


def fit_votes(vote_arrays: DataFrame, tolerance: float = 1e-6) -> VoteModel:
    """Estimate how reliable each rule is from the column ``votes`` of all rows.

    Leave out texts that the base rule drops anyway: their many repetitions would otherwise
    define what bad means. Only the number of rows per vote pattern is collected, at most 3 ** len(RULES) of them.
    An empty table gives the model expected before any text is seen.
    """
    patterns = [(tuple(r["votes"]), r["count"]) for r in vote_arrays.groupBy("votes").count().collect()]
    model = VoteModel(EXPECTED_GOOD_SHARE, (EXPECTED_ON_GOOD,) * len(RULES), (EXPECTED_ON_BAD,) * len(RULES))

    def reestimated(weighted: list[tuple[tuple[int, ...], float]], expected: dict[int, float]) -> tuple[dict[int, float], ...]:
        total = sum(n for _, n in weighted) + IMAGINED
        return tuple(
            {vote: (IMAGINED * share + sum(n for pattern, n in weighted if pattern[rule] == vote)) / total
             for vote, share in expected.items()}
            for rule in range(len(RULES)))

    change = 1.0
    while change > tolerance:
        good, bad = [], []
        for pattern, n in patterns:
            odds = model.prior_log_odds() + sum(model.log_odds(rule, vote) for rule, vote in enumerate(pattern))
            probability = 1 / (1 + math.exp(-odds))
            good.append((pattern, n * probability))
            bad.append((pattern, n * (1 - probability)))
        rows_good, rows = sum(n for _, n in good), sum(n for _, n in patterns)
        share = (IMAGINED * EXPECTED_GOOD_SHARE + rows_good) / (IMAGINED + rows)
        change = abs(share - model.good_share)
        model = VoteModel(share, reestimated(good, EXPECTED_ON_GOOD), reestimated(bad, EXPECTED_ON_BAD))
    return model


def judge(docs: DataFrame, min_posterior: float = 0.5) -> DataFrame:
    """For each row of ``docs``: doc_id, its counts, base_failed, good_probability and kept.

    kept is false for texts that fail the base rule (see ``base_failed``), else whether the
    posterior probability of being good reaches ``min_posterior``. Null and empty texts fail.
    Rows are judged one by one: repeated rows and rows without doc_id get the same verdict as
    any other. Other columns are ignored.
    """
    measured = stored(docs.select("doc_id", text_stats(F.col("text")).alias("stats")))
    stats = F.col("stats")
    model = fit_votes(measured.where(~base_failed(stats)).select(votes(stats).alias("votes")))
    probability = model.posterior(votes(stats))
    return measured.select(
        "doc_id", *[stats[name].alias(name) for name in
                    ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed(stats).alias("base_failed"),
        (~base_failed(stats) & (probability >= min_posterior)).alias("kept"),
        probability.alias("good_probability"),
    )


def drop_poor_texts(docs: DataFrame, min_posterior: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their columns.

    The rows are stored with their votes before any is dropped, so each text is measured once.
    """
    judged = let(text_stats(F.col("text")), lambda stats: F.when(~base_failed(stats), votes(stats)))
    passed = stored(docs.select(F.struct("*").alias("doc"), judged.alias("votes"))).where("votes IS NOT NULL")
    model = fit_votes(passed)
    return passed.where(model.posterior(F.col("votes")) >= min_posterior).select("doc.*")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by the quality rules."""
    return judge(read_table(spark, data_dir, "documents"))
