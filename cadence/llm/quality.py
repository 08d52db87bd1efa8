"""Quality rules as weak supervision: rules vote or abstain, and a fitted model weighs the votes.

Every rule looks at one text statistic and votes good, votes bad or abstains.  No rule decides
alone.  Expectation-maximization estimates, without labels, how common good text is and how often
each rule votes good on good and on bad text; a document is kept when its posterior probability
of being good reaches a half.  The votes are counted per pattern first (at most 3 to the number
of rules), so each fitting step reads a table whose size does not depend on the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import SPACE_CLASS, cut_lineage, once_per_row, read_documents, split_words, text_or_empty
from cadence.workspace import job_dir

SYMBOLS = "#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_marks", "n_lines", "n_dup_lines", "n_repeat_words")

# Each rule: (name, statistic in SQL, votes good up to, votes bad from).  Between the two it abstains.
RULES = (
    ("symbols_per_word", "n_symbols / n_words", 0.05, 0.2),
    ("share_of_marks", "n_marks / (word_chars + n_words)", 0.06, 0.09),
    ("repeated_word_share", "n_repeat_words / n_words", 0.05, 0.2),
    ("repeated_line_share", "n_dup_lines / greatest(n_lines, 1)", 0.1, 0.3),
    ("word_length_off", "abs(word_chars / n_words - 5.5)", 1.5, 2.0),
)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Each row as the struct ``doc``, beside the statistics of its whole text (null counts as empty).

    n_words, word_chars (characters in words), n_symbols, n_marks (characters other than letters,
    accents and white space), n_lines (lines with a word), n_dup_lines (such lines equal to an earlier one) and n_repeat_words (words in a three-word window that occurs
    twice or more in the text, its first place included).
    Everything is computed within the row, so no text is shuffled.
    """
    sized = docs.select(F.struct("*").alias("doc"), text_or_empty().alias("text"))
    counted = sized.withColumn("words", split_words(F.col("text"))).select(
        "doc",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("text", r"[\p{L}\p{M}\s]+", "")).cast("long").alias("n_marks"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE_CLASS}]")).alias("lines"),
        F.expr(
            "if(size(words) < 3, cast(array() as array<bigint>),"
            " transform(sequence(0, size(words) - 3), i -> xxhash64(words[i], words[i + 1], words[i + 2])))"
        ).alias("windows"),
    )
    told = counted.select(
        "doc", "n_words", "word_chars", "n_symbols", "n_marks", "windows",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        (F.size(F.array_distinct("windows")) < F.size("windows")).alias("repeats"),
    )
    # Windows sorted with their places put equal ones side by side.
    placed = told.withColumn(
        "sorted",
        F.when(
            F.col("repeats"),
            F.expr("sort_array(transform(windows, (h, i) -> struct(h, i)))"),
        ),
    ).withColumn(
        "places",
        F.expr(
            "sort_array(transform(filter(sorted, (x, i) -> x.h = get(sorted, i - 1).h or x.h = get(sorted, i + 1).h),"
            " x -> x.i))"
        ),
    )
    covered = F.expr(
        "aggregate(transform(places, (p, k) -> least(3, coalesce(get(places, k + 1) - p, 3))), 0L, (a, x) -> a + x)"
    )
    done = placed.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    return done.select("doc", once_per_row(*STATISTICS))


def with_votes(stats: DataFrame) -> DataFrame:
    """Add ``votes``: per rule true for good, false for bad, null where it abstains.

    A text without words has no ratios, so every rule abstains on it.
    """
    votes = [F.when(F.expr(x) <= good, True).when(F.expr(x) >= bad, False) for _, x, good, bad in RULES]
    none = F.array(*[F.lit(None).cast("boolean") for _ in RULES])
    return stats.withColumn("votes", F.when(F.col("n_words") > 0, F.array(*votes)).otherwise(none))


@dataclass(frozen=True)
class VoteModel:
    """Share of good texts, and per rule how often its votes are bad on good and on bad texts."""

    good_share: float
    bad_on_good: tuple[float, ...]
    bad_on_bad: tuple[float, ...]

    def log_odds(self, votes: list[bool | None]) -> float:
        """Log-odds that a text with these votes is good."""
        odds = math.log(self.good_share / (1 - self.good_share))
        for vote, g, b in zip(votes, self.bad_on_good, self.bad_on_bad, strict=True):
            if vote is not None:
                odds += math.log((1 - g) / (1 - b)) if vote else math.log(g / b)
        return odds


# Where fitting starts, and what a corpus without votes keeps: most text is good, rules are rarely wrong on it.
PRIOR_MODEL = VoteModel(0.9, (0.02,) * len(RULES), (0.3,) * len(RULES))
PRIOR_WEIGHT = 20  # documents that the starting values count for
LEAST_WRONG = 0.02  # every rule is taken to vote bad on at least this share of good texts, so none has a veto


def fit_votes(voted: DataFrame, steps: int = 50) -> VoteModel:
    """Estimate the rules' accuracies from the votes of all rows by expectation-maximization.

    The rows are counted per vote pattern on the cluster; the steps read only that bounded table.
    No rule is taken for faultless on good texts (LEAST_WRONG), so the other rules' good votes can
    outweigh its bad one.  None votes bad more often on good texts than on bad ones, and good texts
    are at least half of all, so a text on which no rule votes bad is always kept.
    """
    patterns = [(r["votes"], r["count"]) for r in voted.groupBy("votes").count().collect()]
    model, prior = PRIOR_MODEL, PRIOR_MODEL
    for _ in range(steps):
        good = [n / (1 + math.exp(-max(-700.0, min(700.0, model.log_odds(v))))) for v, n in patterns]
        n_good, n_all = sum(good), sum(n for _, n in patterns)
        on_good, on_bad = [], []
        for j in range(len(RULES)):
            seen = [(v[j], g, n - g) for (v, n), g in zip(patterns, good, strict=True) if v[j] is not None]
            bad_good = sum(g for vote, g, _ in seen if not vote) + PRIOR_WEIGHT * prior.bad_on_good[j]
            bad_bad = sum(b for vote, _, b in seen if not vote) + PRIOR_WEIGHT * prior.bad_on_bad[j]
            wrong = bad_good / (sum(g for _, g, _ in seen) + PRIOR_WEIGHT)
            on_good.append(min(0.5, max(LEAST_WRONG, wrong)))
            on_bad.append(max(on_good[-1], bad_bad / (sum(b for _, _, b in seen) + PRIOR_WEIGHT)))
        share = (n_good + PRIOR_WEIGHT * prior.good_share) / (n_all + PRIOR_WEIGHT)
        model = VoteModel(max(0.5, share), tuple(on_good), tuple(on_bad))
    return model


def judge(voted: DataFrame, model: VoteModel) -> DataFrame:
    """Add ``good_probability``, ``base_failed`` and ``kept``.

    ``base_failed``: under 50 words, or over half of the words in repeated three-word windows.
    Such texts go; of the others those stay whose probability of being good is a half or more.
    """
    odds = F.lit(model.log_odds([None] * len(RULES)))
    for j, (g, b) in enumerate(zip(model.bad_on_good, model.bad_on_bad, strict=True)):
        vote = F.col("votes")[j]
        odds = odds + F.when(vote, math.log((1 - g) / (1 - b))).when(~vote, math.log(g / b)).otherwise(0.0)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        voted.withColumn("good_probability", 1 / (1 + F.exp(-odds)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("good_probability") >= 0.5))
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with their own columns.

    The rows are written once with their votes; the model is fitted on the votes alone.
    """
    path = job_dir(docs.sparkSession, "quality")
    with_votes(with_statistics(docs)).write.parquet(path)
    voted = docs.sparkSession.read.parquet(path)
    return judge(voted, fit_votes(voted)).where("kept").select("doc.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics, model probability and verdict of every document in ``folder``."""
    stats = with_statistics(read_documents(spark, folder).select("doc_id", "text")).withColumn("doc_id", F.col("doc.doc_id"))
    voted = cut_lineage(with_votes(stats.drop("doc")))  # narrow rows; the texts are read once
    return judge(voted, fit_votes(voted)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "good_probability",
    )
