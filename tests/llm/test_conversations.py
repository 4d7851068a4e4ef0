import hashlib
import random
from collections import defaultdict
from functools import lru_cache

from claimsight.llm import conversations, jobs
from claimsight.llm.conversations import cheapest_edits

SPACES = " \t\n\x0b\f\r"


def plain_repair(turns):
    """Every way to finish from each row, shortest costs first, without bounds or pruning."""
    rows = [turns[k:k + 2] for k in range(0, len(turns), 2)]

    @lru_cache(None)
    def best(row, before, inserted):
        want = "a" if before == "u" else "u"
        ways = [(0, "", ())] if row == len(rows) and before in ("", "a") else []
        if inserted < 2:
            ways.append(step(best(row, want, inserted + 1), 3, "I", (want, None)))
        if row < len(rows):
            role, fault = rows[row]
            ways.append(step(best(row + 1, before, 0), 4, "D", None))
            if fault not in "bd":
                extra = 3 * (fault == "t")
                if role == want or role == "s" and before == "":
                    ways.append(step(best(row + 1, role, 0), extra, "K", ("", row)))
                ways.append(step(best(row + 1, want, 0), extra + 3, "R", (want, row)))
        return min(ways, key=lambda way: way[:2], default=(10**9, "", ()))

    def step(rest, cost, edit, written):
        return rest[0] + cost, edit + rest[1], ((written,) if written else ()) + rest[2]

    return best(0, "", 0)


def plain_report(rows):
    """{conv_id: report} of (conv_id, turn, role, text) rows, where equal turns come in the order given."""
    found = defaultdict(list)
    for conv_id, turn, role, text in rows:
        found[conv_id].append((turn, " " if role is None else role, " " if text is None else text))
    out = {}
    for conv_id, own in found.items():
        own.sort(key=lambda row: (row[0] is not None, row[0] or 0))
        seen, codes = set(), []
        for _, role, text in own:
            end = text.strip(SPACES)[-1:]
            fault = "b" if not end else "d" if (role, text) in seen else "." if end in ".!?" else "t"
            seen.add((role, text))
            codes.append((role[:1] if role[:1] in ("s", "u", "a") else "o") + fault)
        numbers = {turn for turn, *_ in own if turn is not None}
        cost, audit, written = plain_repair("".join(codes))
        names = {"u": "user", "a": "assistant"}
        lines = [f"{names.get(role) or own[row][1]}:{'' if row is None else own[row][2]}" for role, row in written]
        faults = [sum(code[1] == f for code in codes) for f in "bdt"]
        illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(codes, codes[1:]))
        out[conv_id] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *faults, illegal, cost, audit,
                        hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return out


def reports(found):
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    return {r.conv_id: tuple(r[name] for name in names) for r in found.collect()}


def test_search_finds_the_cheapest_and_first_repair():
    choose = random.Random(7)
    for size in [*range(8)] * 150 + [40, 90]:
        turns = "".join(choose.choice("suuaao") + choose.choice("....tbd") for _ in range(size))
        assert cheapest_edits(turns) == plain_repair(turns)[:2], turns


def test_search_stays_short_in_a_long_conversation():
    choose = random.Random(8)
    cost, audit = cheapest_edits("".join(choose.choice("suuaao") + choose.choice("....tbd") for _ in range(50_000)))
    assert cost > 0 and len(audit) >= 50_000


def test_whole_table(spark, small_dir):
    turns = spark.read.parquet(f"{small_dir}/conversations.parquet")
    assert reports(jobs.repaired_conversations(spark, turns, turns)) == plain_report([tuple(r) for r in turns.collect()])


def test_made_up_damage(spark, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK", 4)
    choose, rows = random.Random(9), []  # invented turns, many of them broken on purpose
    for conv_id in range(60):
        for turn in range(choose.randrange(1, 9) if conv_id else 200):
            text = choose.choice(["Yes.", "No!", "and then", "", " \n", "Why?", f"Number {turn}.", None, "Ça va ? "])
            rows.append((conv_id, None if turn == 0 and conv_id % 7 == 0 else turn + conv_id % 3 * (turn > 2),
                         choose.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), text, "x"))
    rows += [row for row in rows if row[0] % 5 == 1]
    rows.sort(key=lambda row: (row[0], row[1] is not None, row[1] or 0))
    schema = "conv_id long, turn long, role string, text string, place string"
    turns = spark.createDataFrame([*rows, (None, 1, "user", "Yes.", "x")], schema).repartition(3)
    ids = spark.createDataFrame([*{(row[0],) for row in rows}, (1000,)], "conv_id long")
    found = reports(jobs.repaired_conversations(spark, turns, ids))
    assert found.pop(1000) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found == plain_report([row[:4] for row in rows])


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert jobs.repaired_conversations(spark, none, none).count() == 0
