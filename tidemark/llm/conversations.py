"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn. Rows can be kept, given another role or
deleted, and turns without text can be inserted. The edits are found by
depth-first branch-and-bound: a prefix of edits is followed only while its cost
and a lower bound of what the rest costs can still beat the best repair found,
and only if no better prefix has come to the same row and role before.

Rows are sorted so that every conversation comes twice in a row: first without
texts, to find the edits, then with them, to apply the edits as the rows pass
by. One task handles a conversation, as its turns depend on each other, but it
holds only some bytes per turn, never the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What edits cost, and what a truncated turn costs that isn't deleted.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
NAMES = {"K": "keep", "R": "rerole", "D": "delete", "I": "insert"}
#: Which role may follow which, by initials; the empty one stands for the beginning.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: The roles after which a conversation may end.
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
GAPS = " \t\n\v\f\r"


class Turn(NamedTuple):
    """What counts of a row: the initial of its role and its first fault."""

    initial: str
    fault: str | None


def _added(last: str) -> str:
    """The role that a turn gets which is inserted or changed after ``last``."""
    return "a" if last == "u" else "u"


def _edits(turn: Turn, last: str) -> Iterator[tuple[str, int, str]]:
    """Edits of a row after role ``last``, as (initial, cost, role then), in the order of their initials."""
    yield "D", DELETE, last
    if turn.fault in ("blank", "duplicate"):
        return
    extra = TRUNCATED if turn.fault else 0
    if turn.initial and turn.initial in FOLLOWS[last]:
        yield "K", KEEP + extra, turn.initial
    yield "R", REROLE + extra, _added(last)


def lower_bounds(turns: list[Turn]) -> list[dict[str, int]]:
    """What the rows from each place on cost at least, by the last role before them.

    The bounds regard costs alone, not which of several cheapest repairs is
    chosen. So they are close enough for conversations of any length.
    """
    def with_inserts(plain: dict[str, float]) -> dict[str, float]:
        once = {last: min(cost, INSERT + plain[_added(last)]) for last, cost in plain.items()}
        return {last: min(cost, INSERT + once[_added(last)]) for last, cost in plain.items()}

    known: dict[Turn, dict[str, list[tuple[int, str]]]] = {}
    bounds = [with_inserts({last: 0 if last in ENDS else float("inf") for last in FOLLOWS})]
    for turn in reversed(turns):
        if turn not in known:
            known[turn] = {last: [(cost, then) for _, cost, then in _edits(turn, last)] for last in FOLLOWS}
        after = bounds[-1]
        bounds.append(with_inserts({last: min(cost + after[then] for cost, then in edits) for last, edits in known[turn].items()}))
    return bounds[::-1]


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """Cost and initials of the cheapest edits that make a sound conversation; the least initials, if several are."""
    bounds = lower_bounds(turns)
    # Some repair costs as little as the first bound says, so nothing dearer is ever followed.
    best = bounds[0][""] + 1, ""
    reached: list[dict[str, int]] = [{} for _ in range(len(turns) + 1)]
    path: list[str] = []
    # Alternatives still to follow: edits made before, the edit, cost, place and last role after it.
    stack = [(0, "", 0, 0, "")]
    while stack:
        depth, edit, cost, place, last = stack.pop()
        # Branches are followed in the order of their initials: what comes later must be cheaper to be better.
        if cost + bounds[place][last] >= best[0] or cost >= reached[place].get(last, float("inf")):
            continue
        reached[place][last] = cost
        del path[depth:]
        path.append(edit)
        if place == len(turns) and last in ENDS:
            best = cost, "".join(path)
            continue
        branches = [(*e, place + 1) for e in _edits(turns[place], last)] if place < len(turns) else []
        branches.append(("I", INSERT, _added(last), place))
        stack += [(len(path), e, cost + extra, then, role) for e, extra, role, then in sorted(branches, reverse=True)]
    return best


def _script(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The edits of each conversation with its rows, inserted turns among them."""
    turns: list[Turn] = []
    edits, step, last = "", 0, ""
    for batch in batches:
        rows, steps, kinds, roles = [], [], [], []

        def insert(row: int) -> None:
            nonlocal step, last
            last = _added(last)
            rows.append(row), kinds.append("I"), roles.append(ROLES[last])
            step += 1
            steps.append(step)

        columns = (batch.column(c).to_pylist() for c in ("texts", "place", "initial", "fault", "role"))
        for row, (texts, place, initial, fault, role) in enumerate(zip(*columns)):
            if not texts:
                if place == 1:
                    turns = []
                turns.append(Turn(initial, fault))
                continue
            if place == 1:
                edits, step, last = cheapest_edits(turns)[1], 0, ""
            while edits[step] == "I":
                insert(row)
            kind = edits[step]
            if kind != "D":
                last = initial if kind == "K" else _added(last)
            rows.append(row), kinds.append(kind)
            roles.append({"K": role, "R": ROLES.get(last), "D": None}[kind])
            step += 1
            steps.append(step)
            if place == len(turns):
                while step < len(edits):
                    insert(row)
        own = pa.array([None if kind == "I" else row for row, kind in zip(rows, kinds)], pa.int32())
        text = pa.array(["" if kind == "I" else None for kind in kinds], pa.string())
        taken = {
            "conv_id": batch.column("conv_id").take(pa.array(rows, pa.int32())),
            "step": pa.array(steps, pa.int64()),
            "edit": pa.array([NAMES[kind] for kind in kinds], pa.string()),
            "new_role": pa.array(roles, pa.string()),
            "text": pc.coalesce(batch.column("text").take(own), text),
        }
        yield pa.RecordBatch.from_arrays(
            [taken[f.name] if f.name in taken else batch.column(f.name).take(own) for f in schema], schema=schema)


def repair_script(rows: DataFrame) -> DataFrame:
    """Every turn of ``rows`` (conv_id, turn, role, text) with the edit it needs, and the turns to insert.

    Returned are conv_id, ``step`` (from 1 in each conversation), ``edit``
    (keep, rerole, delete or insert), ``fault`` (blank, duplicate, truncated or
    null), turn, role, ``new_role`` (null if deleted) and text. What isn't deleted is the repaired
    conversation. The steps of a conversation follow one another in one partition.

    Turns are taken in their order, those without a number first; rows with
    the same number are ordered by role and text. A null text counts as empty,
    a role that is null or empty must be changed, and rows without conv_id
    form one conversation. Other columns are left out, and an empty table gives none.
    """
    text = F.coalesce("text", F.lit(""))
    core = F.rtrim(text, F.lit(GAPS))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    found = (
        rows.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", text.alias("text"),
                    (core == "").alias("blank"), F.right(core, F.lit(1)).isin(".", "!", "?").alias("ended"))
        .withColumn("place", F.row_number().over(in_order))
        .withColumn("fault", F.when(F.col("blank"), "blank").when(F.row_number().over(alike) > 1, "duplicate")
                    .when(~F.col("ended"), "truncated"))
        .withColumn("initial", F.coalesce(F.left("role", F.lit(1)), F.lit("")))
    )
    twice = (
        found.withColumn("texts", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn("text", F.when(F.col("texts"), F.col("text")))
        .select("conv_id", "texts", "place", "initial", "fault", "turn", "role", "text")
        .sortWithinPartitions("conv_id", "texts", "place")
    )
    kind = rows.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, step long, edit string, fault string, turn long, role string, new_role string, text string"
    return twice.mapInArrow(_scripts, schema)


def _scripts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = next(batches, None)
    if first is None:
        return
    text, whole = pa.string(), pa.int64()
    schema = pa.schema([("conv_id", first.schema.field("conv_id").type), ("step", whole), ("edit", text), ("fault", text),
                        ("turn", whole), ("role", text), ("new_role", text), ("text", text)])
    yield from _script(chain([first], batches), schema)


class Report:
    """Figures of one conversation, gathered from its script step by step."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.first = self.last = self.before = None
        self.n_turns = self.illegal = self.cost = self.n_kept = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.audit, self.digest = [], hashlib.sha256()

    def add(self, edit: str, fault: str | None, turn: int | None, role: str | None, new_role: str | None, text: str) -> None:
        self.audit.append(edit[0].upper())
        self.cost += {"keep": KEEP, "rerole": REROLE, "delete": DELETE, "insert": INSERT}[edit]
        if edit != "insert":
            if turn is not None and turn != self.last:
                self.first, self.last, self.n_turns = turn if self.first is None else self.first, turn, self.n_turns + 1
            if fault:
                self.faults[fault] += 1
                self.cost += TRUNCATED * (fault == "truncated" and edit != "delete")
            initial = (role or "")[:1]
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
        if edit != "delete":
            self.digest.update(f"{chr(10) * (self.n_kept > 0)}{new_role or ''}:{text}".encode())
            self.n_kept += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.n_turns if self.n_turns else 0
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    report, kind = None, None
    for batch in batches:
        done, kind = [], batch.schema.field("conv_id").type
        columns = (batch.column(c).to_pylist() for c in ("conv_id", "step", "edit", "fault", "turn", "role", "new_role", "text"))
        for conv_id, step, *rest in zip(*columns):
            if step == 1:
                done += [report.row()] if report else []
                report = Report(conv_id)
            report.add(*rest)
        if done:
            yield _table(done, names, kind)
    if report:
        yield _table([report.row()], names, kind)


def _table(rows: list[tuple], names: list[str], kind: pa.DataType) -> pa.RecordBatch:
    kinds = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def repair_report(script: DataFrame) -> DataFrame:
    """One row per conversation of a ``repair_script``, taken as it comes from there.

    ``gaps`` counts the numbers missing between the first and the last turn,
    ``illegal`` the neighbours whose roles can't follow each other, both before the
    repair; ``audit`` has the initials of the edits, ``repaired_sha256`` the digest of
    the repaired turns as lines of role:text.
    """
    kind = script.schema["conv_id"].dataType.simpleString()
    figures = ", ".join(f"{c} long" for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return script.mapInArrow(_reports, f"conv_id {kind}, {figures}, audit string, repaired_sha256 string")
