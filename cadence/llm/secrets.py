"""Finding secrets in texts: fixed formats, and long runs that look random rather than written.

The fixed formats are password and token assignments, access key ids and long hexadecimal runs.
For everything else two character Markov models compete: one of random strings, one of ordinary
identifiers.  Both are trained on labelled samples, and a run whose log-likelihood ratio favours
the random model clearly enough is a secret.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import once_per_row, read_documents, split_words, text_or_empty

# Kinds in the order that ties at one start take: pattern, capturing group that is measured, fewest characters.
FORMATS = {
    "assign": (
        r"""(?=[apstAPST])(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM_KIND = "random"
RANDOM_RUN = r"(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"

SAMPLE_DOCUMENTS = 1000  # documents that labelled samples are drawn from
LEAST_RATIO = 1.0  # mean log-likelihood ratio per character pair from which a run counts as random


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Array of (start, rank, kind, end) of the matches whose ``group`` has ``least`` characters.

    Places count characters from 0; the text between matches gives the distance from one to the next.
    """
    rank = [*FORMATS, RANDOM_KIND].index(kind)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    told = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    pieces = F.zip_with(F.zip_with(whole, told, lambda m, v: F.struct(F.length(m).alias("m"), F.length(v).alias("v"))),
                        F.transform(F.split(text, pattern, -1), F.length), lambda x, gap: F.struct(x.m, x.v, gap.alias("gap")))
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    walked = F.aggregate(
        F.filter(pieces, lambda x: x.m.isNotNull()),
        F.struct(F.lit(0).alias("at"), none.alias("found")),
        lambda a, x: F.struct(
            (a.at + x.gap + x.m).alias("at"),
            F.when(x.v < least, a.found).otherwise(F.concat(a.found, F.array(F.struct(
                (a.at + x.gap).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                (a.at + x.gap + x.m).alias("end"),
            )))).alias("found"),
        ),
    ).found
    return F.when(text.rlike(pattern), walked).otherwise(none)


def format_spans(text: Column) -> Column:
    """Spans of the fixed formats in ``text``, by start and then by kind."""
    return F.sort_array(F.concat(*[_spans(text, kind, *rule) for kind, rule in FORMATS.items()]))


def labelled_samples(docs: DataFrame, n: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Labelled strings from ``n`` documents chosen by a hash of doc_id: ``value`` and ``random``.

    Values found by the fixed formats are random; ordinary identifiers are every fifteenth word
    of the same texts and the two after it, written as snake_case, CONSTANT_CASE and camelCase.
    """
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(n).distinct()
    texts = docs.join(F.broadcast(chosen), "doc_id").select(text_or_empty().alias("text"))  # n rows of one integer
    values = [F.regexp_extract_all("text", F.lit(p), F.lit(g)) for p, g, _ in FORMATS.values()]
    random = texts.select(F.explode(F.concat(*values)).alias("value"), F.lit(True).alias("random")).where("length(value) >= 16")
    plain = F.transform(split_words(F.regexp_replace("text", "[^A-Za-z]+", " ")), F.lower)
    words = texts.where(~F.col("text").rlike("|".join(f"(?:{p})" for p, _, _ in FORMATS.values()))).select(once_per_row_array(plain))
    three = words.select(F.explode(F.expr(
        "if(size(w) < 3, array(), transform(sequence(0, size(w) - 3, 15), i -> slice(w, i + 1, 3)))")).alias("w"))
    snake, camel = F.concat_ws("_", "w"), F.regexp_replace(F.initcap(F.concat_ws(" ", "w")), " ", "")
    ordinary = three.select(F.explode(F.array(snake, F.upper(snake), camel)).alias("value"), F.lit(False).alias("random"))
    return random.union(ordinary)


def once_per_row_array(words: Column) -> Column:
    """``words`` as the column ``w``, computed once for each row."""
    return F.explode(F.array(words)).alias("w")


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of random against ordinary for every pair of neighbouring characters.

    The pairs are counted on the cluster; the result has one entry per pair of the alphabet.  Half
    of the random model is uniform, since a random string may use any character; the ordinary model
    has one part in a hundred, so unseen pairs stay possible.
    """
    pairs = samples.where("length(value) > 1").select("random", F.explode(F.expr(
        "transform(sequence(1, length(value) - 1), i -> substring(value, i, 2))")).alias("pair"))
    counts = {True: Counter(), False: Counter()}
    known = F.col("pair").rlike(r"^[A-Za-z0-9+/_-]{2}$")
    for r in pairs.where(known).groupBy("random", "pair").count().collect():
        counts[r["random"]][r["pair"]] = r["count"]
    out, uniform = [], 1 / len(ALPHABET)
    for a in ALPHABET:
        total = {k: sum(c[a + b] for b in ALPHABET) for k, c in counts.items()}
        share = {k: {b: c[a + b] / total[k] if total[k] else uniform for b in ALPHABET} for k, c in counts.items()}
        out += [math.log((share[True][b] + uniform) / 2) - math.log(0.99 * share[False][b] + 0.01 * uniform) for b in ALPHABET]
    return out


def randomness(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio per character pair of ``value``; above 0 it looks random."""
    table = F.split(F.lit(",".join(f"{x:.6g}" for x in ratios)), ",").cast("array<double>")
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)

    def mean(c: Column) -> Column:
        steps = F.sequence(F.lit(0), F.size(c) - 2)
        return F.aggregate(steps, F.lit(0.0), lambda a, i: a + F.get(table, F.get(c, i) * len(ALPHABET) + F.get(c, i + 1))) / (F.size(c) - 1)

    # The step over an array of one makes the codes a variable, read off once however long the value is.
    return F.get(F.transform(F.array(codes), mean), F.lit(0))


def with_spans(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Each row as the struct ``doc``, with ``text``, ``base`` (fixed formats) and ``spans`` (all of them).

    Spans are (start, rank, kind, end), sorted; a random run that overlaps a fixed format is left
    to that format.  A null text counts as empty.
    """
    text = F.col("text")
    read = docs.select(F.struct("*").alias("doc"), text_or_empty().alias("text"))
    runs = F.filter(
        _spans(text, RANDOM_KIND, RANDOM_RUN, 0, 20),
        lambda s: randomness(F.substring(text, s.start + 1, s.end - s.start), ratios) >= LEAST_RATIO,
    )
    base = read.select("doc", "text", format_spans(text).alias("base"), runs.alias("runs")).select(
        "doc", once_per_row("text", "base", "runs"))
    free = F.filter("runs", lambda r: ~F.exists("base", lambda b: (b.start < r.end) & (r.start < b.end)))
    return base.withColumn("spans", F.sort_array(F.concat("base", free))).drop("runs")


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with ``mask`` in place of every secret; n_chars follows where there is such a column."""
    found = with_spans(docs, train_ratios(labelled_samples(docs)))
    walked = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda a, s: F.struct(
            F.greatest(a.at, s.end).alias("at"),
            F.when(s.start < a.at, a.out).otherwise(
                F.concat(a.out, F.substring("text", a.at + 1, s.start - a.at), F.lit(mask))).alias("out"),
        ),
        lambda a: F.concat(a.out, F.substring(F.col("text"), a.at + 1, F.length("text"))),
    )
    masked = found.select("doc", F.explode(F.array(F.when(F.size("spans") > 0, walked).otherwise(F.col("doc.text")))).alias("masked"))
    new = {"text": F.col("masked"), "n_chars": F.coalesce(F.length("masked"), F.col("doc.n_chars")) if "n_chars" in docs.columns else None}
    return masked.select(*[
        new[c].cast(docs.schema[c].dataType).alias(c) if c in new else F.col(f"doc.`{c}`") for c in docs.columns])


def spans_text(spans: str) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document in ``folder``."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    found = with_spans(docs, train_ratios(labelled_samples(docs)))
    return found.select(
        "doc.doc_id",
        *[F.size(F.array_remove(F.transform("base", lambda s: s.kind != k), True)).cast("long").alias(f"n_{k}") for k in FORMATS],
        F.sha2(spans_text("base"), 256).alias("base_sha256"),
        spans_text("spans").alias("spans"),
    )
