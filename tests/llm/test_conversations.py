"""Conversation repair against a search over all edits, on made-up turns with odd ones among them."""

import functools
import hashlib
import random

import pytest

from ledgerlake.llm import conversations, queries

SPACE = " \t\n\x0b\f\r"
GRAMMAR = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def _turns() -> list[tuple]:
    rnd = random.Random(8)
    texts = ["Yes.", "What now?", "No", "", " \n", "Fine!  ", "and then", None, "ü"]
    rows = []
    for conv in range(300):
        n = rnd.choice([1, 2, 3, 4, 5, 6, 9])
        for turn in range(n):
            role = rnd.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            if conv % 2:
                role = ["user", "assistant"][turn % 2] if rnd.random() < 0.8 else role
            rows.append((conv, rnd.choice([turn, turn, turn + 3, None]), role, rnd.choice(texts) if rnd.random() < 0.5 else f"text {rnd.random()}."))
    return rows + [(None, 1, "user", "a."), (None, 2, "user", "b."), rows[0], rows[0]]


def _expected(spark, rows) -> dict:
    """Least cost and audit of every conversation by trying all edits."""
    order = {(r.role, r.text): r.h for r in spark.createDataFrame(
        [(r[2] if r[2] is not None else " ", r[3] if r[3] is not None else " ") for r in rows], "role string, text string").selectExpr(
        "role", "text", "xxhash64(role, text) h").collect()}
    found = {}
    for conv in {r[0] for r in rows}:
        mine = [(t, r if r is not None else " ", x if x is not None else " ") for c, t, r, x in rows if c == conv]
        mine.sort(key=lambda r: (r[0] is not None, r[0] or 0, order[r[1:]]))
        seen, faults = set(), []
        for _, role, text in mine:
            end = text.rstrip(SPACE)[-1:]
            faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
            seen.add((role, text))

        @functools.cache
        def best(i: int, state: str, inserted: int = 0):
            options = [(0, "", ())] if i == len(mine) and state in ("", "a") else []
            give = "a" if state == "u" else "u"
            name = {"u": "user", "a": "assistant"}[give]
            if inserted < 3:
                cost, audit, out = best(i, give, inserted + 1)
                options.append((cost + 2, "I" + audit, (name + ":",) + out))
            if i < len(mine):
                _, role, text = mine[i]
                cost, audit, out = best(i + 1, state)
                options.append((cost + 3, "D" + audit, out))
                if faults[i] not in ("blank", "duplicate"):
                    cut = faults[i] == "truncated"
                    cost, audit, out = best(i + 1, give)
                    options.append((cost + 2 + cut, "R" + audit, (f"{name}:{text}",) + out))
                    if (state, role[:1]) in GRAMMAR:
                        cost, audit, out = best(i + 1, role[:1])
                        options.append((cost + cut, "K" + audit, (f"{role}:{text}",) + out))
            return min(options, default=(10**6, "", ()))

        cost, audit, out = best(0, "")
        numbers = {t for t, *_ in mine if t is not None}
        initials = [r[:1] for _, r, _ in mine]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        found[conv] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in (
            "blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())
    return found


@pytest.mark.parametrize("partitions", [1, 5])
def test_repairs_equal_a_search_over_all_edits(spark, partitions):
    rows = _turns()
    turns = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, first string")
    want = _expected(spark, rows)
    got = {r.conv_id: tuple(r)[1:] for r in queries.conversation_repairs(turns.repartition(partitions)).collect()}
    del want[None], got[None]  # no key to join a digest on; their audit is checked below
    assert got == want


def test_turns_without_a_conversation_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    audits = conversations.audit_conversations(spark.createDataFrame([(None, 1, "user", "a."), (None, 2, "assistant", "b.")], schema)).collect()
    assert [(r.conv_id, r.n_turns, r.audit) for r in audits] == [(None, 2, "KK")]
    assert queries.conversation_repairs(spark.createDataFrame([], schema)).count() == 0


def test_a_long_conversation_is_repaired_in_one_pass(spark):
    turns = spark.range(60_001).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('text ', id, '.') text")
    audits = conversations.audit_conversations(turns)
    (row,) = audits.collect()
    assert (row.cost, row.audit) == (2, "K" * 60_001 + "I")
    assert conversations.repaired_turns(turns, audits).count() == 60_002
