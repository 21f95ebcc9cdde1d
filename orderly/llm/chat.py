"""Chat transcripts to training text: who speaks in each line, then turns in one fixed form.

The lines of a conversation are the output of a hidden Markov model whose states are the
roles.  A line shows a speaker's marker or none, whether a message begins with it, the role that the table
gives it, its length, and whether it asks something.  How often a role does so, and which role follows
which, is counted on a bounded sample of messages with known roles; the most likely sequence of roles is then found by
Viterbi's method.  Missing or unknown roles are thus recovered, and messages that hold lines of
several speakers are taken apart.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Other names of the roles, in tables and in front of lines.
NAMES = {"system": 0, "instructions": 0, "developer": 0, "user": 1, "human": 1, "customer": 1, "question": 1, "q": 1,
         "assistant": 2, "ai": 2, "bot": 2, "gpt": 2, "model": 2, "agent": 2, "answer": 2, "a": 2}
MARKER = re.compile(r"^\s*(?:\*\*|\[|<\|?|#+ )?(" + "|".join(NAMES) + r")(?:\*\*|\]|\|?>)?\s*(?::(?:\*\*)?|(?<=[\]>])|$)\s*", re.IGNORECASE)
#: Turns of a conversation that are read together; longer ones are read in such parts, joined by the roles at their ends.
TURNS = 512
#: Messages without a conversation or turn that a task reads at a time, each by itself.
LOOSE = 4096
#: Probability that a marker or a role in the table is right.
RELIABLE = 0.98


def features(text: str) -> tuple[int, bool]:
    """Length of a line on a doubling scale, and whether it asks something."""
    return min(len(text).bit_length(), 12), "?" in text


class Model:
    """Log probabilities of first roles, of roles anywhere, of roles after roles where a message begins, and of features by role."""

    def __init__(self, conversations: Iterable[list[tuple[str | None, str]]]):
        first, after, seen = Counter(), Counter(), Counter()
        for turns in conversations:
            before = None
            for role, text in turns:
                role = NAMES.get((role or "").strip().lower())
                if role is not None:
                    seen.update((role, f) for f in map(features, text.split("\n")))
                    first[role] += before is None
                    after[before, role] += before is not None
                before = role
        share = lambda n, total, kinds: math.log((n + 0.5) / (total + 0.5 * kinds))
        states = range(len(ROLES))
        self.first = [share(first[r], sum(first.values()), 3) for r in states]
        known = [first[r] + sum(after[q, r] for q in states) for r in states]
        self.anywhere = [share(n, sum(known), 3) for n in known]
        self.after = [[share(after[q, r], sum(after[q, s] for s in states), 3) for r in states] for q in states]
        total = [sum(n for (q, _), n in seen.items() if q == r) for r in states]
        self.seen = {(r, (size, asks)): share(seen[r, (size, asks)], total[r], 26) for r in states for size in range(13) for asks in (False, True)}


Line = tuple[bool, int | None, str]


def weights(model: Model, lines: list[Line]) -> list[tuple[list[list[float]], list[float]]]:
    """Of each line, the log probabilities of its role after each role, and of what it shows by role."""
    states, right, wrong = range(len(ROLES)), math.log(RELIABLE), math.log((1 - RELIABLE) / 2)
    stay = [[0.0 if q == r else -50.0 for r in states] for q in states]
    out = []
    for begins, told, text in lines:
        mark = MARKER.match(text)
        mark = NAMES[mark[1].lower()] if mark else None
        shown = [model.seen[r, features(text)] + (0 if told is None else right if told == r else wrong) + (0 if mark is None else 2 * (right if mark == r else wrong)) for r in states]
        # Within a message the speaker only changes at a marker.
        out.append((model.after if begins or mark is not None else stay, shown))
    return out


def best_ways(steps: Iterable[tuple[list[list[float]], list[float]]], start: list[float]) -> tuple[list[float], list[list[int]]]:
    """Score of the best way to each role at the last step, and at each step the role before; ``start`` is for the first step's roles."""
    states, score, back = range(len(ROLES)), start, []
    for k, (step, shown) in enumerate(steps):
        come = [max(states, key=lambda q, r=r: score[q] + step[q][r]) for r in states]
        score = [(score[come[r]] + step[come[r]][r] if k else start[r]) + shown[r] for r in states]
        back.append(come)
    return score, back


def walk_back(score: list[float], back: list[list[int]], last: int | None = None) -> list[int]:
    """The roles on the best way, or on the best one that ends with the role ``last``."""
    role, out = max(range(len(ROLES)), key=lambda r: score[r]) if last is None else last, []
    for come in reversed(back):
        out.append(role)
        role = come[role]
    return out[::-1]


def roles_of_lines(model: Model, lines: list[Line], start: list[float] | None = None, last: int | None = None) -> list[int]:
    """The most likely role of each line, given whether it begins a message, the role in the table, and its text.

    The first line begins a conversation unless ``start`` has other log probabilities of its role; ``last`` is the last line's role, if known.
    """
    return walk_back(*best_ways(weights(model, lines), start or model.first), last)


def lines_of(messages: list[tuple[str | None, str | None]]) -> list[Line]:
    return [(k == 0, NAMES.get((role or "").strip().lower()), line) for role, text in messages for k, line in enumerate((text or "").split("\n"))]


def ways_through(model: Model, messages: list[tuple[str | None, str | None]]) -> list[list[float]]:
    """Score of the best way to each role at the end of a part, after each role before it and, last, if the conversation begins with it."""
    steps = weights(model, lines_of(messages))
    return [best_ways(steps, start)[0] for start in (*model.after, model.first)]


def roles_at_ends(parts: list[list[list[float]]]) -> list[int]:
    """The role at the end of each part on the best way through the whole conversation, from each part's :func:`ways_through`."""
    return walk_back(*best_ways([(ways, [0.0] * len(ROLES)) for ways in parts], parts[0][-1]))


def turns_of(model: Model, messages: list[tuple[str | None, str | None]], start: list[float] | None = None, last: int | None = None) -> list[tuple[str, str]]:
    """Role and text of each turn, without speakers' markers; lines of one role in a row are one turn."""
    lines = lines_of(messages)
    turns: list[tuple[int, list[str]]] = []
    for role, (_, _, text) in zip(roles_of_lines(model, lines, start, last), lines, strict=True):
        if not turns or turns[-1][0] != role:
            turns.append((role, []))
        turns[-1][1].append(MARKER.sub("", text))
    return [(ROLES[role], "\n".join(text).strip()) for role, text in turns]


def fit(messages: DataFrame, sample: int = 5000, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> Model:
    """A model from the messages of about ``sample`` / 5 random conversations; at most ``sample`` messages are read."""
    share = min(1.0, 2 * sample / max(1, messages.count()))
    some = messages.where((F.xxhash64(conversation).cast("double") / 2.0**64 + 0.5) < share).limit(sample)
    talks: dict[object, list] = {}
    for key, _, who, said in sorted(some.select(conversation, turn, role, text).collect(), key=lambda r: (str(r[0]), r[1] or 0)):
        talks.setdefault(key, []).append((who, said or ""))
    return Model(talks.values())


def format_chats(messages: DataFrame, sample: int = 5000, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Turns in canonical form: ``conv_id``, ``part``, ``position``, ``role``, ``text`` and ``rendered``.

    A conversation is read in order of ``turn``, in parts of 512 turns; roles are those of the most likely
    sequence of the whole conversation.  ``rendered`` is
    ``<|role|>``, the text and ``<|end|>`` on lines of their own; the parts' turns in order make up
    the training text.  Null texts count as empty; turns that end up empty are left out, and so are repeated rows.
    A message with a null conversation or turn has no neighbours: it is read by itself, in a ``part`` below 0.
    An empty table gives no rows.
    """
    model = fit(messages, sample, conversation, turn, role, text)
    loose = F.col(conversation).isNull() | F.col(turn).isNull()
    spread = messages.where(loose).count() // LOOSE + 1

    def messages_of(table: pa.Table) -> list[tuple[str | None, str | None]]:
        return [m[1:] for m in sorted(zip(*(table[c].to_pylist() for c in ("turn", "role", "text")), strict=True), key=lambda r: (r[0] or 0, r[1] or "", r[2] or ""))]

    def through(table: pa.Table) -> pa.Table:
        return pa.table({"conv_id": table["conv_id"][:1], "part": table["part"][:1], "ways": pa.array([ways_through(model, messages_of(table))], pa.list_(pa.list_(pa.float64())))})

    def ends(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        last = roles_at_ends(table["ways"].to_pylist())
        return pa.table({"conv_id": table["conv_id"], "part": table["part"], "before": pa.array([None, *last[:-1]], pa.int32()), "last": pa.array(last, pa.int32())})

    def run(table: pa.Table, known: pa.Table) -> pa.Table:
        if table["part"][0].as_py() < 0:
            turns = [t for m in messages_of(table) for t in turns_of(model, [m], model.anywhere)]
        else:
            before, last = (known[c][0].as_py() if len(known) else None for c in ("before", "last"))
            turns = turns_of(model, messages_of(table), None if before is None else model.after[before], last)
        turns = [(r, t) for r, t in turns if t]
        n = len(turns)
        return pa.table({"conv_id": pa.array([table["conv_id"][0].as_py()] * n, table["conv_id"].type), "part": pa.array([table["part"][0].as_py()] * n, pa.int64()),
                         "position": pa.array(range(n), pa.int64()), "role": pa.array([r for r, _ in turns], pa.string()),
                         "text": pa.array([t for _, t in turns], pa.string())})

    part = F.when(loose, -1 - F.pmod(F.xxhash64(turn, role, text), F.lit(spread))).otherwise(F.greatest(F.floor(F.col(turn) / TURNS), F.lit(0)))
    rows = messages.select(F.col(conversation).alias("conv_id"), F.col(turn).cast("long").alias("turn"), F.col(role).alias("role"),
                           F.col(text).alias("text"), part.cast("long").alias("part")).distinct()
    kind = messages.schema[conversation].dataType.simpleString()
    # Only conversations of several parts are read twice, first for the roles at the parts' ends.
    later = rows.where("part > 0")
    long = rows.where("part = 0").join(later.select("conv_id").distinct(), "conv_id", "left_semi").unionByName(later)
    known = (long.groupBy("conv_id", "part").applyInArrow(through, f"conv_id {kind}, part long, ways array<array<double>>")
             .groupBy("conv_id").applyInArrow(ends, f"conv_id {kind}, part long, before int, last int"))
    turns = (rows.groupBy("conv_id", "part").cogroup(known.groupBy("conv_id", "part"))
             .applyInArrow(run, f"conv_id {kind}, part long, position long, role string, text string"))
    return turns.withColumn("rendered", F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n<|end|>")))
