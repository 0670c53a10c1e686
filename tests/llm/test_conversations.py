"""Repair and common beginnings of small made-up conversations."""

from collections import defaultdict
from itertools import product

from tidemark.llm import dialogue, prefixes

TURNS = "conv_id long, turn long, role string, text string, place string, cost int"


def table(spark, conversations):
    rows = [(c, i, role, text, "own", 0) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, TURNS)


def legal(roles):
    rest = roles[1:] if roles[:1] == "s" else roles
    return roles == "" or (rest != "" and rest == "ua" * (len(rest) // 2))


def cheapest(letters):
    """The least cost and first audit among all that insert at most two turns before each edit."""
    best = (10**9, "")
    for edits in product("DKR", repeat=len(letters)):
        for inserts in product(range(3), repeat=len(letters) + 1):
            audit, roles, cost = "", "", 5 * sum(inserts)
            for n, edit, (role, fault) in zip(inserts, (*edits, ""), (*letters, ("", "")), strict=True):
                for step in "I" * n + edit:
                    audit += step
                    fits = "a" if roles[-1:] == "u" else "u"
                    roles += {"D": "", "K": role}.get(step, fits)
                cost += {"D": 2, "R": 1}.get(edit, 0) + 5 * (edit in ("K", "R") and fault == "truncated")
                cost += 10**6 * (edit in ("K", "R") and fault in ("blank", "duplicate"))
            if legal(roles):
                best = min(best, (cost, audit))
    return best


def test_cheapest_repairs(spark):
    kinds = {"s": ("system", "S."), "u": ("user", "U{}."), "a": ("assistant", "A{}!"), "x": ("tool", "T{}?"), "U": ("user", "u{}"), "b": ("assistant", " \n")}
    scripts = ["".join(p) for n in range(1, 4) for p in product(kinds, repeat=n)]
    conversations = {i: [(kinds[k][0], kinds[k][1].format(at)) for at, k in enumerate(script)] for i, script in enumerate(scripts)}
    report, repaired = dialogue.repair(table(spark, conversations))
    left = defaultdict(list)
    for r in repaired.orderBy("conv_id", "place").collect():
        left[r.conv_id].append((r.role, r.text))
    for r in report.collect():
        letters, seen = [], set()
        for role, text in conversations[r.conv_id]:
            fault = "blank" if not text.strip() else "duplicate" if (role, text) in seen else "" if text[-1] in ".!?" else "truncated"
            letters.append((role[0], fault))
            seen.add((role, text))
        assert (r.cost, r.audit) == cheapest(tuple(letters)), scripts[r.conv_id]
        assert r.blank == sum(f == "blank" for _, f in letters) and r.duplicate == sum(f == "duplicate" for _, f in letters)
        assert legal("".join(role[0] for role, _ in left[r.conv_id]))


def test_repair_of_odd_rows(spark):
    long = [("user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(3_000)]
    rows = [(1, None, "user", "Hi.", "", 0), (1, 4, None, None, "", 0), (1, 2, "assistant", "Yo.", "", 0), (None, 1, "user", "Alone.", "", 0)]
    report, repaired = dialogue.repair(table(spark, {7: long}).union(spark.createDataFrame(rows, TURNS)))
    got = {r.conv_id: r for r in report.collect()}
    assert (got[7].audit, got[7].cost, got[7].illegal, got[7].gaps) == ("K" * 3_000, 0, 0, 0)
    assert (got[1].audit, got[1].blank, got[1].gaps) == ("KKD", 1, 1)
    assert (got[None].audit, got[None].cost) == ("D", 2)
    assert repaired.filter("conv_id is null").count() == 0 and repaired.count() == 3_002
    report, repaired = dialogue.repair(table(spark, {1: long[:1]}).limit(0))
    assert report.count() == 0 and repaired.count() == 0


def test_prefixes_across_blocks(spark):
    turns = lambda *names: [("user", f"word {n}") for n in names]
    conversations = {
        5: turns(*range(70)),
        6: turns(*range(70)),
        3: turns(*range(60)),
        9: turns(*range(30), 99, *range(31, 50)),
        2: turns(*range(8)),
        8: turns(*range(24)),
        4: turns(98, *range(40)),
        7: [(None, None)],
    }
    ids = spark.createDataFrame([(i,) for i in [*conversations, 1, 1, None]], "conv_id long")
    tree, ends = prefixes.prefix_tree(table(spark, conversations), ids)
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in tree.collect()}
    conversations[1] = []
    members = defaultdict(list)
    for c in sorted(conversations):
        for depth in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:depth])].append(c)
    want = {}
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = sum(all(longer[: len(other)] != other for longer in below if len(longer) == len(other) + 1) for other in below)
        saved = sum((len(members[other]) - 1) * len((other[-1][1] or "").split()) for other in below if other)
        want[convs[0], len(node)] = (members[node[:-1]][0] if node else None, len(convs), len(children), leaves, saved)
    assert got == want
    assert {(r.ending, r.conv_id, r.depth) for r in ends.collect()} == {
        (c, members[tuple(turns)][0], len(turns)) for c, turns in conversations.items()
    }


def test_prefixes_of_nothing(spark):
    tree, ends = prefixes.prefix_tree(table(spark, {1: [("user", "a")]}).limit(0))
    assert tree.count() == 0 and ends.count() == 0
