"""Repair of conversations at the least cost, so that they read ``system? (user assistant)+``.

1. Every turn becomes one letter: who speaks, and what is wrong with the text. A conversation's
   letters are its signature.
2. Signatures are sorted by their ends. Those that end alike then follow each other, and their
   common end is one chain of automaton nodes. For each node and each state of the grammar, the
   least cost from there to the end and the first edit on that way are found once, for all
   conversations that pass through it.
3. Following the edits from the start gives a signature's audit, which its conversations share.

Edits: ``K`` keeps a turn, ``R`` gives it the role that fits, ``D`` deletes it and ``I`` inserts one
without text. Of audits that cost the same, the first in ASCII order is taken.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.ordered import Joined, folded
from tidemark.session import stored

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs

# A letter of a signature: the role's initial (x: any other) for a sound turn, in upper case for a
# truncated one, and as a digit for one that must go.
ROLES, MUST_GO = "suax", "0123"

# States of the grammar: at the start, after the system turn, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEXT = (USER, USER, ASSISTANT, USER)  # after a turn whose role is chosen to fit
SPEAKER = {USER: "user", ASSISTANT: "assistant"}
ENDS = (START, ASSISTANT)

AUDIT = "signature string, cost long, illegal long, audit string, steps array<struct<place: int, role: string>>"


def _with_inserts(options: list[list[tuple[int, str]]]) -> list[tuple[int, str]]:
    """The best (cost, edit) of each state, where turns may be inserted before the next edit."""
    far = (1 << 60, "")
    best = [min(ways, default=far) for ways in options]
    for _ in range(2):  # after two inserts, the grammar is back in the same state
        best = [min(own, (best[NEXT[state]][0] + INSERT, "I")) for state, own in enumerate(best)]
    return best


END = _with_inserts([[(0, "")] if state in ENDS else [] for state in range(4)])


def _node(letter: str, after: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """The best (cost, edit) of each state before ``letter``, given those ``after`` it."""
    options = []
    for state in range(4):
        ways = [(after[state][0] + DELETE, "D")]
        if letter not in MUST_GO:
            fault = TRUNCATED if letter.isupper() else 0
            kept = KEPT.get((state, letter.lower()))
            if kept is not None:
                ways.append((after[kept][0] + fault, "K"))
            ways.append((after[NEXT[state]][0] + fault + REROLE, "R"))
        options.append(ways)
    return _with_inserts(options)


def _initial(letter: str) -> str:
    return ROLES[MUST_GO.index(letter)] if letter in MUST_GO else letter.lower()


def _follow(signature: str, nodes: list) -> tuple[str, list[dict]]:
    """The audit of a signature, and the source place (None: inserted) and new role (None: its own) of each turn it leaves."""
    audit, steps, state, left = [], [], START, len(signature)
    while edit := nodes[left][0][state][1]:
        audit.append(edit)
        place = None if edit == "I" else len(signature) - left
        left -= edit != "I"
        if edit != "D":
            state = KEPT[state, signature[place].lower()] if edit == "K" else NEXT[state]
            steps.append({"place": place, "role": None if edit == "K" else SPEAKER[state]})
    return "".join(audit), steps


def audit_sorted(batches):
    """Audits of signatures that come sorted by their reversed letters."""
    # nodes[n] belongs to the last n letters of the current signature: the best edits, and how many
    # of its neighbouring turns break the order of roles.
    previous, nodes = "", [(END, 0)]
    for batch in batches:
        rows = []
        for signature in batch.column(0).to_pylist():
            ending, shared = signature[::-1], 0
            while shared < min(len(ending), len(previous)) and ending[shared] == previous[shared]:
                shared += 1
            del nodes[shared + 1 :]
            for at in range(shared, len(ending)):
                best, illegal = nodes[-1]
                pair = _initial(ending[at]) + _initial(ending[at - 1]) if at else "ua"
                nodes.append((_node(ending[at], best), illegal + (pair not in ("su", "ua", "au"))))
            previous = ending
            audit, steps = _follow(signature, nodes)
            rows.append({"signature": signature, "cost": nodes[-1][0][START][0], "illegal": nodes[-1][1], "audit": audit, "steps": steps})
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=AUDIT_ARROW)


AUDIT_ARROW = pa.schema(
    [
        ("signature", pa.string()),
        ("cost", pa.int64()),
        ("illegal", pa.int64()),
        ("audit", pa.string()),
        ("steps", pa.list_(pa.struct([("place", pa.int32()), ("role", pa.string())]))),
    ]
)


def marked(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Every turn with its ``place`` (from 0), ``fault`` (blank, duplicate, truncated or null) and ``letter``.

    Turns stand in order of ``turn``, nulls first, then of role and text. A null role or text
    counts as an empty one. A turn is a duplicate if its conversation has the same role and text
    before it, and truncated if it doesn't end in ``.``, ``!`` or ``?``.
    """
    rows = turns.select(
        F.col(key).alias("key"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")
    )
    place = F.row_number().over(Window.partitionBy("key").orderBy(F.asc_nulls_first("turn"), "role", "text")) - 1
    again = F.row_number().over(Window.partitionBy("key", "role", "text").orderBy("place")) > 1
    last = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    fault = F.when(last == "", "blank").when(again, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    return rows.withColumn("place", place).withColumn("fault", fault).withColumn("letter", _letter(F.col("role"), F.col("fault")))


def _letter(role: Column, fault: Column) -> Column:
    initial = F.when(F.substring(role, 1, 1).isin("s", "u", "a"), F.substring(role, 1, 1)).otherwise("x")
    return F.when(fault == "truncated", F.upper(initial)).when(fault.isNotNull(), F.translate(initial, ROLES, MUST_GO)).otherwise(initial)


def repair(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """What is wrong with every conversation of ``turns`` and the cheapest repair; and the repaired turns.

    The first table has one row per conversation: ``key``, ``gaps`` (turn numbers that are missing
    between the first and the last), ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal``
    (neighbours other than system-user, user-assistant, assistant-user), ``cost`` and ``audit``.
    The second has ``key``, ``place`` (from 0), ``role`` and ``text`` of each turn after the repair;
    a conversation of which nothing is left has none. Rows without key are one conversation.
    """
    rows = stored(marked(turns, key, turn, role, text), "marked-turns")
    count = lambda name: F.count_if(F.col("fault") == name).alias(name)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    counts = rows.groupBy("key").agg(gaps, count("blank"), count("duplicate"), count("truncated"))

    signatures = stored(folded(rows.select("key", "place", "letter"), ["key"], ["place"], "letter", "signature", Joined), "signatures")
    ending = F.reverse("signature")
    audits = signatures.select("signature").distinct().repartitionByRange(ending).sortWithinPartitions(ending).mapInArrow(audit_sorted, AUDIT)
    repairs = stored(signatures.join(stored(audits, "audits"), "signature"), "repairs")

    report = counts.join(repairs.select(F.col("key").alias("of"), "illegal", "cost", "audit"), F.col("key").eqNullSafe(F.col("of"))).drop("of")
    left = repairs.select(F.col("key").alias("of"), F.posexplode("steps").alias("new_place", "step")).select("of", "new_place", "step.*")
    source = rows.select("key", F.col("place").alias("source"), F.col("role").alias("own"), "text")
    same = F.col("of").eqNullSafe(F.col("key")) & (F.col("place") == F.col("source"))
    repaired = left.join(source, same, "left").select(
        F.col("of").alias(key), F.col("new_place").alias("place"), F.coalesce("role", "own").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return report.withColumnRenamed("key", key), repaired
