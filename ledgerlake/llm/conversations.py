"""Repair the turn structure of conversations at the least cost.

A conversation is well formed when its roles read ``(system? (user assistant)+)?``.  Every
turn is kept (free), given another role (2) or deleted (3), and empty turns may be inserted
(2).  Blank and repeated turns must go; a truncated turn that stays adds 1.

*Shared suffixes.*  Only roles and faults matter, so each conversation is reduced to a
signature of one letter per turn, and equal signatures are solved once.  The different
signatures are sorted by their reversal and dealt over the tasks in ranges.  Signatures that
end alike then follow each other, and a stack holds the automaton's path for the current one:
each node is a suffix, with the cost to go and the best edit for every state of the grammar.
A node is worked out once for all signatures that share it (once per task at the borders of
the ranges), and memory grows with the longest conversation only.

*Streams of turns.*  Turns are sorted by conversation and read one after another, so a
conversation of any length takes the memory of its signature, not of its texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {REROLE: 2, DELETE: 3, INSERT: 2}
MUST_GO = "x"  # in signatures; other turns are s, u, a or o (any other role), in capitals when truncated
# States of the grammar: nothing yet, after system, after user, after assistant.
EXPECTS = "uuau"  # the role to give or insert in each state
AFTER = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
FINAL = (True, False, False, True)
SALTS = 32

AUDITS = ("conv_id long, n_turns long, gaps long, blank long, duplicate long, truncated long, illegal long, signature string")


def _prepared(turns: DataFrame) -> DataFrame:
    """Turns with a digest of role and text, which also orders turns of one number."""
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, text).withColumn("same", F.xxhash64("role", "text"))


def _signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done, current, columns = [], None, [c.split()[0] for c in AUDITS.split(", ")]

    def close() -> None:
        if current is not None:
            conv, signature, seen, numbers, counts, _ = current
            gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
            done.append((conv[0], len(signature), gaps, *counts, "".join(signature)))

    def batch() -> pa.RecordBatch:
        rows = pa.RecordBatch.from_pylist([dict(zip(columns, x)) for x in done], pa.schema(
            [(c, pa.string() if c == "signature" else pa.int64()) for c in columns]))
        done.clear()
        return rows

    for b in batches:
        for conv, turn, same, initial, last in zip(*(b.column(c).to_pylist() for c in ("conv_id", "turn", "same", "initial", "last"))):
            if current is None or current[0][0] != conv:
                close()
                current = (conv,), [], set(), [], [0, 0, 0, 0], [None]
            _, signature, seen, numbers, counts, before = current
            if turn is not None:  # in order: least, greatest, how many
                numbers[:] = [numbers[0], turn, numbers[2] + (turn != numbers[1])] if numbers else [turn, turn, 1]
            if before[0] is not None and before[0] + initial not in ("su", "ua", "au"):
                counts[3] += 1
            before[0] = initial
            letter = initial if initial in ("s", "u", "a") else "o"
            if not last:
                counts[0] += 1
                letter = MUST_GO
            elif same in seen:
                counts[1] += 1
                letter = MUST_GO
            elif last not in ".!?":
                counts[2] += 1
                letter = letter.upper()
            seen.add(same)
            signature.append(letter)
        if done:
            yield batch()
    close()
    if done:
        yield batch()


def _node(letter: str, after: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """Cost to go and first edit of every grammar state before a turn; ``after`` is the same
    for what follows it.  Of equally cheap edits the alphabetically first wins: options
    differ in their first letter, so this makes the whole audit the least one."""
    found = []
    for state in range(4):
        options = [(COST[DELETE] + after[state][0], DELETE)]
        if letter != MUST_GO:
            cut = letter.isupper()
            kept = AFTER.get(letter.lower(), (None,) * 4)[state]
            if kept is not None:
                options.append((cut + after[kept][0], KEEP))
            options.append((cut + COST[REROLE] + after[AFTER[EXPECTS[state]][state]][0], REROLE))
        found.append(min(options))
    return _inserted(found)


def _inserted(found: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """Allow for turns inserted first; two in a row are all that can ever help."""
    for _ in range(2):
        found = [min(one, (COST[INSERT] + found[AFTER[EXPECTS[s]][s]][0], INSERT)) for s, one in enumerate(found)]
    return found


END = _inserted([(0, "") if final else (1 << 40, "") for final in FINAL])


def _audits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path, nodes = "", [END]  # the reversed signature so far and a node for each of its prefixes
    for b in batches:
        costs, audits = [], []
        for reverse in b.column("reverse").to_pylist():
            shared = 0
            while shared < min(len(path), len(reverse)) and path[shared] == reverse[shared]:
                shared += 1
            del nodes[shared + 1 :]
            for letter in reverse[shared:]:
                nodes.append(_node(letter, nodes[-1]))
            path, state, at, edits = reverse, 0, len(reverse), []
            while edit := nodes[at][state][1]:
                edits.append(edit)
                if edit == KEEP:
                    state = AFTER[reverse[at - 1].lower()][state]
                elif edit != DELETE:
                    state = AFTER[EXPECTS[state]][state]
                at -= edit != INSERT
            costs.append(nodes[-1][0][0])
            audits.append("".join(edits))
        yield pa.RecordBatch.from_arrays([b.column("reverse"), pa.array(costs, pa.int64()), pa.array(audits, pa.string())], ["reverse", "cost", "audit"])


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults of every conversation and the cheapest edits that repair its structure.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns go by number, nulls first; turns of one number stand in a fixed order that depends on
    their role and text.  Returns one row per conversation: ``conv_id``, ``n_turns``, ``gaps``
    (numbers missing between the first and the last), the turns that are ``blank`` (no
    character but white space), ``duplicate`` (role and text seen earlier) or ``truncated``
    (not ending in ``.``, ``!`` or ``?``), each counted under its first fault, ``illegal``
    (neighbours that don't go from system to user, user to assistant or back), ``cost`` and
    ``audit``: a letter per edit in order (K keep, R give another role, D delete, I insert).
    Of equally cheap audits the alphabetically first counts.  A null role or text counts as
    one space; turns without a ``conv_id`` form one conversation.
    """
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    narrow = _prepared(turns).select("conv_id", "turn", "same", F.substring("role", 1, 1).alias("initial"), last.alias("last"))
    found = narrow.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "same").mapInArrow(_signatures, AUDITS)
    found = found.withColumn("reverse", F.reverse("signature")).drop("signature")
    solved = found.select("reverse").distinct().repartitionByRange("reverse").sortWithinPartitions("reverse").mapInArrow(
        _audits, "reverse string, cost long, audit string")
    # Most conversations share a few signatures: these are dealt over several tasks.
    solved = solved.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return found.withColumn("part", F.pmod(F.xxhash64("conv_id"), F.lit(SALTS)).cast("int")).join(
        solved, ["reverse", "part"]).drop("reverse", "part")


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    audit, at, place, state = "", 0, 0, 0
    for b in batches:
        out = []

        def insert(conv) -> None:
            nonlocal at, place, state
            while audit[at : at + 1] == INSERT:
                state = AFTER[EXPECTS[state]][state]
                out.append((conv, place, "user" if state == 2 else "assistant", "", INSERT))
                at, place = at + 1, place + 1

        for conv, edits, role, text in zip(*(b.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if edits is not None:
                audit, at, place, state = edits, 0, 0, 0
                insert(conv)
                continue
            edit = audit[at]
            at += 1
            if edit != DELETE:
                state = AFTER[role[0] if edit == KEEP else EXPECTS[state]][state]
                out.append((conv, place, role if edit == KEEP else "user" if state == 2 else "assistant", text, edit))
                place += 1
            insert(conv)
        if out:
            columns = list(zip(*out))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
                pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()))], ["conv_id", "place", "role", "text", "edit"])


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``place`` (from 0), ``role``,
    ``text`` and ``edit`` (K, R or I).

    ``audits`` is what ``audit_conversations`` found for ``turns``.  The turns of a
    conversation follow each other in order within one partition.
    """
    rows = _prepared(turns).withColumn("audit", F.lit(None).cast("string"))
    heads = audits.select("conv_id", "audit").withColumn("first", F.lit(True))
    both = rows.withColumn("first", F.lit(False)).unionByName(heads, allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("first"), "turn", "same").select(
        "conv_id", "audit", "role", "text").mapInArrow(_repaired, "conv_id long, place long, role string, text string, edit string")


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from hashlib import sha256

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], pa.int64()), pa.array([h for _, h in done], pa.string())],
                                          ["conv_id", "sha256"])

    done, current, digest = [], None, None
    for b in batches:
        for conv, place, role, text in zip(*(b.column(c).to_pylist() for c in ("conv_id", "place", "role", "text"))):
            if place == 0:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = conv, sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        if done:
            yield row()
            done = []
    if digest:
        done.append((current, digest.hexdigest()))
        yield row()


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` (lowercase hex) of the lines ``role:text`` of every
    conversation that ``repaired_turns`` left a turn of."""
    return repaired.mapInArrow(_digests, "conv_id long, sha256 string")
