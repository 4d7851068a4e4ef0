"""Repair of damaged conversations: the cheapest edits after which the turns alternate again.

A repaired conversation is empty, or has pairs of a user's and an assistant's turn, after one
system turn at most. Turns that are blank or repeat an earlier one must go. Each edit has a
cost; the cheapest sequence of edits is found by depth-first branch and bound.

Spark orders the turns, finds repeated ones and brings the texts back in. The search sees two
letters for each turn, so a conversation takes no more room there than its list of edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsight.llm.columns import SPACES
from claimsight.llm.workspace import Workspace

#: What the edits cost. A turn that breaks off adds `TRUNCATED` unless it is deleted.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Turns of one conversation that are first brought together.
BLOCK = 4096

# What stands before a turn: nothing, a system, a user's or an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that must come next, and what stands before the turn after it.
NEXT = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}


def _edits(turns: str, row: int, before: int) -> list[tuple[str, int, int, int]]:
    """(edit, next row, what stands before it, cost) of all edits possible here, in alphabetical order."""
    role, after = NEXT[before]
    insert = ("I", row, after, INSERT)
    if 2 * row == len(turns):
        return [insert]
    delete = ("D", row + 1, before, DELETE)
    own, fault = turns[2 * row], turns[2 * row + 1]
    if fault in "bd":
        return [delete, insert]
    extra = TRUNCATED if fault == "t" else 0
    if own == role:
        return [delete, insert, ("K", row + 1, after, extra)]
    keep = [("K", row + 1, SYSTEM, extra)] if own == "s" and before == START else []
    return [delete, insert, *keep, ("R", row + 1, after, extra + REROLE)]


def _bounds(turns: str) -> list[list[int]]:
    """For each row and what stands before it, a cost that the rest needs at least, if it may end anywhere."""
    bounds = [[0] * 4]
    for row in range(len(turns) // 2 - 1, -1, -1):
        rest = bounds[-1]
        own = [min(cost + rest[after] for edit, _, after, cost in _edits(turns, row, before) if edit != "I") for before in range(4)]
        once = [min(own[b], INSERT + own[NEXT[b][1]]) for b in range(4)]
        bounds.append([min(own[b], INSERT + once[NEXT[b][1]]) for b in range(4)])
    return bounds[::-1]


@lru_cache(100_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """The least cost of a repair, and its edits' initials; of equally cheap ones the first in the alphabet.

    `turns` has two letters for each turn: s, u, a or o (another role), and b (blank),
    d (duplicate), t (truncated) or a dot. Edits are Keep, Rerole, Delete and Insert.
    """
    last, bounds = len(turns) // 2, _bounds(turns)
    done = lambda row, before: row == last and before in (START, ASSISTANT)
    # A first solution, always by the most promising edit, limits the search from the start.
    row, before, limit = 0, START, 1
    while not done(row, before):
        _, row, before, cost = min(_edits(turns, row, before), key=lambda e: e[3] + bounds[e[1]][e[2]])
        limit += cost
    # Edits are tried in alphabetical order, so whatever comes later must be cheaper to count.
    reached = [[limit] * 4 for _ in range(last + 1)]
    best, stack = None, [(0, START, 0, None)]
    while stack:
        row, before, cost, path = stack.pop()
        if cost + bounds[row][before] >= limit or cost >= reached[row][before]:
            continue
        reached[row][before] = cost
        if done(row, before):
            best, limit = path, cost
            continue
        for edit, to, after, more in reversed(_edits(turns, row, before)):
            stack.append((to, after, cost + more, (path, edit)))
    edits = []
    while best:
        best, edit = best
        edits.append(edit)
    return limit, "".join(reversed(edits))


def written_turns(turns: str, edits: str) -> list[str]:
    """For each turn what is written in its place: k as it is, u or a under that role, U or A a new turn."""
    out, new, row, before = [], "", 0, START
    for edit in edits:
        role, after = NEXT[before]
        if edit == "I":
            new, before = new + role.upper(), after
            continue
        if edit != "D":
            before = SYSTEM if edit == "K" and turns[2 * row] == "s" else after
        out.append(new + {"D": "", "K": "k", "R": role}[edit])
        new, row = "", row + 1
    if new:
        out[-1] += new
    return out


class ConversationRepair:
    """Repairs `turns` (conv_id, turn, role, text).

    Turns are taken by number, those without one first, and equal numbers by role and then by a digest of
    the text. A null role or text counts as one space. Rows without a `conv_id` belong to no conversation and are left out.
    """

    def __init__(self, space: Workspace, turns: DataFrame):
        self.space = space
        role, text = (F.coalesce(name, F.lit(" ")) for name in ("role", "text"))
        turns = turns.filter("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
        key = F.unhex(F.md5(F.col("text").cast("binary"))).alias("text_key")
        self.texts = turns.select("conv_id", "role", key, "text")
        end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
        self.placed = space.store(
            turns.select("conv_id", "turn", "role", key, end.alias("end"))
            .repartitionByRange("conv_id", "turn", "role", "text_key")
            .sortWithinPartitions("conv_id", "turn", "role", "text_key")
            .withColumn("place", F.monotonically_increasing_id()), "turns")
        self.plans = space.store(self._plans(), "plans")

    def _plans(self) -> DataFrame:
        """(conv_id, first, written, report): what becomes of each block of turns; one block per conversation has the report."""
        firsts = self.placed.filter("end != ''").groupBy("conv_id", "role", "text_key").agg(F.min("place").alias("place"))
        initial = F.left("role", F.lit(1))
        fault = F.when(F.col("end") == "", "b").when(F.isnull("fresh"), "d").when(~F.col("end").isin(*".!?"), "t").otherwise(".")
        code = F.concat(F.when(initial.isin(*"sua"), initial).otherwise("o"), fault).alias("code")
        coded = self.placed.join(firsts.select("place", F.lit(True).alias("fresh")), "place", "left").select("conv_id", "place", code)
        blocks = coded.groupBy("conv_id", F.floor(F.col("place") / BLOCK)).agg(
            F.min("place").alias("first"), _in_order("place", "code").alias("turns"))
        whole = blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("first", "turns"))).alias("blocks"))
        counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
        report = pa.struct([(name, pa.int64()) for name in counts] + [("audit", pa.string())])
        kind = self.placed.schema["conv_id"].dataType.simpleString()

        def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for conv_id, found in zip(batch["conv_id"].to_pylist(), batch["blocks"].to_pylist(), strict=True):
                    turns = "".join(block["turns"] for block in found)
                    cost, audit = cheapest_edits(turns)
                    roles, faults = turns[::2], turns[1::2]
                    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False))
                    summary = (*(faults.count(fault) for fault in "bdt"), illegal, cost, audit)
                    written, done = written_turns(turns, audit), 0
                    for block in found:
                        size = len(block["turns"]) // 2
                        rows.append((conv_id, block["first"], ",".join(written[done : done + size]),
                                     None if done else dict(zip([*counts, "audit"], summary, strict=True))))
                        done += size
                columns = zip(*rows, strict=True) if rows else [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, [batch["conv_id"].type, pa.int64(), pa.string(), report], strict=True)],
                    ["conv_id", "first", "written", "report"])

        fields = ", ".join(f"{name}: bigint" for name in counts)
        return whole.mapInArrow(plan, f"conv_id {kind}, first long, written string, report struct<{fields}, audit: string>")

    def report(self) -> DataFrame:
        """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) of each conversation before repair."""
        gaps = self.placed.groupBy("conv_id").agg(F.coalesce(
            F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("bigint").alias("gaps"))
        return gaps.join(self.plans.filter("report is not null").select("conv_id", "report.*"), "conv_id")

    def repaired(self) -> DataFrame:
        """(conv_id, place, step, role, text): the repaired turns, in order of `place` and `step`. New turns have no text."""
        rows = self.plans.select("first", F.posexplode(F.split("written", ",")).alias("at", "written")).filter("written != ''")
        steps = rows.select((F.col("first") + F.col("at")).alias("place"), F.posexplode(F.split("written", "")).alias("step", "written"))
        new = F.col("written").isin("U", "A")
        role = F.when(F.col("written") == "k", F.col("role")).otherwise(
            F.when(F.lower("written") == "u", "user").otherwise("assistant"))
        # A kept turn is the only one of its role and text that is left in its conversation.
        own = self.placed.join(steps, "place").select(
            "conv_id", "place", "step", F.when(~new, F.col("role")).alias("role"),
            F.when(~new, F.col("text_key")).alias("text_key"), role.alias("new_role"))
        texts = self.texts.groupBy("conv_id", "role", "text_key").agg(F.any_value("text").alias("text"))
        return own.join(texts, ["conv_id", "role", "text_key"], "left").select(
            "conv_id", "place", "step", F.col("new_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _in_order(order: str, text: str) -> Column:
    """The texts of a group end to end."""
    return F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(order, text))), lambda row: row[text]), "")


def digests(turns: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of each conversation's `role:text` lines, which are read one after the other and not gathered."""
    kind = turns.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "role", "text")), strict=True):
                line = f"{role}:{text}".encode()
                if conv_id == current:
                    running.update(b"\n" + line)
                    continue
                if running:
                    done.append((current, running.hexdigest()))
                current, running = conv_id, hashlib.sha256(line)
            yield rows(done, batch["conv_id"].type)
        if running:
            yield rows([(current, running.hexdigest())], batch["conv_id"].type)

    def rows(done: list[tuple], of: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], of), pa.array([d[1] for d in done], pa.string())],
                                          ["conv_id", "repaired_sha256"])

    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step") \
        .select("conv_id", "role", "text").mapInArrow(digest, f"conv_id {kind}, repaired_sha256 string")
