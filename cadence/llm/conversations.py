"""Repairing conversations in which turns are lost, repeated, empty, cut short or given to the wrong speaker.

A sound conversation is empty, or has an optional system turn and then user and assistant in turn,
the assistant last.  Edits keep a turn, give it to the other speaker, delete it or insert an empty one.
The cheapest series of edits is a shortest path through (turn, last speaker).  Cost and edits of a
path are one whole number: its high digits are the cost, its low digits the letters of the edits, one
digit each, padded with zeros at the end.  The smaller number is then the cheaper path, and of equally
cheap ones that whose letters come first in the alphabet, so taking the minimum decides everything.

Each turn reaches its task twice, first without its text.  The path is known before the texts pass by,
so no task ever holds the texts of a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.common import SPACES

# What each edit costs; keeping or rerolling a truncated turn costs TRUNCATED more.
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
TRUNCATED = 1
LETTERS = "DIKR"  # digits 1 to 4 of a path; 0 is padding
SOUND, BLANK, CUT = 0, 1, 2  # what a turn's own text shows

# Speaker of the last turn so far -> initial of the next turn -> that turn as the last one.
FOLLOWS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
ENDS = ("", "a")
SPEAKERS = {"u": "user", "a": "assistant"}

PLAN_SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)
TURNS_SCHEMA = "conv_id long, place long, edit string, turn long, role string, text string"


def cheapest_edits(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits for turns given as (initial of the role, must go, truncated)."""
    width = 3 * (2 * len(turns) + 4)  # bits for the letters of any path worth taking
    low = (1 << width) - 1
    step = {c: {edit: ((cost + c) << width) + ((LETTERS.index(edit) + 1) << width - 3) for edit, cost in COSTS.items()} for c in (0, TRUNCATED)}

    def ahead(path: int, edit: str, more: int = 0) -> int:
        """``path`` with one edit in front: its letters move one digit down."""
        return (path & ~low) + ((path & low) >> 3) + step[more][edit]

    def with_inserts(paths: dict[str, int]) -> dict[str, int]:
        for _ in range(2):  # a user and an assistant turn; a third would only lead back
            for last, follows in FOLLOWS.items():
                options = [ahead(paths[x], "I") for x in follows if x in SPEAKERS and x in paths]
                if options:
                    paths[last] = min(paths.get(last, options[0]), *options)
        return paths

    best = with_inserts(dict.fromkeys(ENDS, 0))
    for initial, must_go, cut in reversed(turns):
        paths, more = {}, TRUNCATED if cut else 0
        for last, follows in FOLLOWS.items():
            options = [ahead(best[last], "D")]
            if not must_go:
                options += [ahead(best[x], "R", more) for x in follows if x in SPEAKERS]
                if initial in follows:
                    options.append(ahead(best[initial], "K", more))
            paths[last] = min(options)
        best = with_inserts(paths)
    letters = [(best[""] & low) >> at & 7 for at in range(width - 3, -1, -3)]
    return best[""] >> width, "".join(LETTERS[x - 1] for x in letters if x)


@dataclass
class Plan:
    """What is wrong with a conversation, and the edits that mend it."""

    gaps: int = 0
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0
    cost: int = 0
    audit: str = ""
    turns: list[tuple[str, bool, bool]] = field(default_factory=list)


def make_plan(rows: Iterable[tuple]) -> Plan:
    """The plan for the turns of one conversation, given in order as (turn, seal, initial, state of the text)."""
    plan, seen, numbers, first, last, before = Plan(), set(), 0, None, None, None
    for turn, seal, initial, state in rows:
        if turn is not None and turn != last:
            numbers, first, last = numbers + 1, turn if first is None else first, turn
        again = state != BLANK and seal in seen
        seen.add(seal)
        plan.blank += state == BLANK
        plan.duplicate += again
        plan.truncated += state == CUT and not again
        plan.illegal += before is not None and before + initial not in ("su", "ua", "au")
        plan.turns.append((initial, again or state == BLANK, state == CUT))
        before = initial
    plan.gaps = last - first + 1 - numbers if numbers else 0
    plan.cost, plan.audit = cheapest_edits(plan.turns)
    return plan


def apply_plan(plan: Plan, rows: Iterable[tuple]) -> Iterator[tuple]:
    """Every edit of the plan with the turn that it leaves or deletes, as (edit, turn, role, text)."""
    last, rows = "", iter(rows)
    for edit in plan.audit:
        turn, role, text = (None, None, "") if edit == "I" else next(rows)
        if edit in "IR":
            last = next(x for x in FOLLOWS[last] if x in SPEAKERS)
            role = SPEAKERS[last]
        elif edit == "K":
            last = role[:1]
        yield edit, turn, role, text


def _edited(turns: DataFrame, tell: Callable[[int, Plan, Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Rows of ``schema`` that ``tell`` makes of each conversation's plan and edited turns."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    end = F.rtrim(text, F.lit(SPACES))
    state = F.when(end == "", BLANK).when(F.substring(end, -1, 1).isin(*".!?"), SOUND).otherwise(CUT)
    seal = F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text)))
    read = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), seal.alias("seal"),
        F.substring(role, 1, 1).alias("initial"), state.alias("state"), role.alias("role"), text.alias("text"))
    whole = F.col("whole")
    twice = read.withColumn("whole", F.explode(F.array(F.lit(False), F.lit(True)))).select(
        "conv_id", "whole", "turn", "seal", "initial", "state", *[F.when(whole, F.col(c)).alias(c) for c in ("role", "text")])
    dealt = twice.repartition("conv_id").sortWithinPartitions("conv_id", "whole", "turn", "seal")
    arrow = pa.schema([(f.split()[0], pa.int64() if f.endswith("long") else pa.string()) for f in schema.split(", ")])

    def stories(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True))
        plan = Plan()
        for (conv_id, whole), some in groupby(rows, key=itemgetter(0, 1)):
            if whole:
                yield from tell(conv_id, plan, apply_plan(plan, ((r[2], r[6], r[7]) for r in some)))
            else:
                plan = make_plan(r[2:6] for r in some)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in stories(batches):
            held.append(row)
            size += 100 + sum(len(x) for x in row if isinstance(x, str))
            if size > 1 << 22:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), arrow.types)], schema=arrow)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), arrow.types)], schema=arrow)

    return dealt.mapInArrow(run, schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of every sound conversation that the cheapest edits give: conv_id, place, edit, turn, role, text.

    ``turns`` has conv_id, turn, role and text; other columns are left out.  Turns are taken by number,
    null first, and those of one number in the order of a digest of role and text, so copies stand
    together.  A null role or text counts as empty, and a null conv_id as a conversation of its own.
    ``place`` counts from 0.  Inserted turns have no number and an empty text.  Conversations that end up
    empty have no rows.  A role other than system, user and assistant, told by its initial, can't be kept.
    """

    def told(conv_id: int, plan: Plan, edited: Iterator[tuple]) -> Iterator[tuple]:
        kept = (x for x in edited if x[0] != "D")
        return ((conv_id, place, *x) for place, x in enumerate(kept))

    return _edited(turns, told, TURNS_SCHEMA)


def conversation_reports(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: what is wrong with it, the cheapest edits, and a digest of the repaired turns.

    A turn's first fault counts: ``blank`` (white space only), ``duplicate`` (role and text of an earlier
    turn) or ``truncated`` (no mark at the end of the sentence).  ``gaps`` counts missing turn numbers,
    ``illegal`` neighbours whose speakers can't follow each other.  ``audit`` has one letter per edit.
    ``repaired_sha256`` is that of the lines ``role:text``.  Turns are read as in
    :func:`repair_conversations`.  Conversations of the table ``conversations`` (conv_id) that have no
    turns get zeros.
    """

    def told(conv_id: int, plan: Plan, edited: Iterator[tuple]) -> Iterator[tuple]:
        digest, between = hashlib.sha256(), b""
        for edit, _, role, text in edited:
            if edit != "D":
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"
        yield (conv_id, plan.gaps, plan.blank, plan.duplicate, plan.truncated, plan.illegal, plan.cost, plan.audit, digest.hexdigest())

    reports = _edited(turns, told, PLAN_SCHEMA)
    if conversations is None:
        return reports
    ids = conversations.select(F.col("conv_id").cast("long").alias("_id")).distinct()
    known = ids.join(reports, F.col("_id").eqNullSafe(F.col("conv_id")), "left")
    zero = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return known.select(
        F.col("_id").alias("conv_id"), *zero, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
