"""Near-duplicate groups equal those of a comparison of all pairs."""

import random

from homeledger.llm.components import components
from homeledger.llm.neardup import near_duplicates


def shingle_set(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_by_brute_force(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    smallest = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return {i: (len(sets[i]), smallest[i], smallest[i] == i) for i in sets}


def made_up_texts():
    pick = random.Random(3)
    rows = [(5000, None), (5001, ""), (5002, " \t\n"), (5003, "two words"), (5004, "TWO\twords"), (5005, "é"), (5006, "É")]
    for base in range(12):
        words = [f"w{pick.randrange(5000)}" for _ in range(pick.choice([5, 40, 200, 900]))]
        for copy in range(8):
            edited = list(words)
            for _ in range(copy * len(words) // 150):
                edited[pick.randrange(len(edited))] = "edit"
            rows.append((100 * base + copy, " ".join(edited)))
    return rows


def test_groups_equal_brute_force(table):
    rows = made_up_texts()
    found = near_duplicates(table(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == groups_by_brute_force(rows)


def test_empty_table(table):
    assert near_duplicates(table([], "doc_id long, text string")).collect() == []


def test_a_long_chain_is_one_component(table):
    edges = table([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}
