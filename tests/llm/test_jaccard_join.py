"""The similarity join against all pairs of small corpora; every text is made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from crashlens.llm import jaccard_join
from crashlens.llm.jaccard_join import cheapest_boundary, near_duplicate_classes

SCHEMA = "doc_id long, text string, node string, component_id int"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()


def all_pairs(rows):
    sets = [shingles(t) for _, t in rows]
    group, links = list(range(len(rows))), [0] * len(rows)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and rows[i][0] is not None and rows[j][0] is not None and 100 * len(a & b) >= 80 * len(a | b):
                links[i] += 1
                links[j] += 1
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    lowest = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group) if rows[g][0] is not None}
    return sorted(((d, len(s), None if d is None else lowest[g], n) for (d, _), s, g, n in zip(rows, sets, group, links, strict=True)), key=str)


def result(spark, rows):
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], SCHEMA)
    return sorted((tuple(r) for r in near_duplicate_classes(docs).collect()), key=str)


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(999)}"
    return words


@pytest.mark.parametrize("part_nodes", [3, 2048])
def test_matches_all_pairs(spark, monkeypatch, part_nodes):
    monkeypatch.setattr(jaccard_join, "PART_NODES", part_nodes)
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(3000)}"
    common = [word() for _ in range(30)]
    rows = []
    for size in [*range(1, 26), 60, 150, 400]:
        base = [word() for _ in range(size)]
        rows += [" ".join(base), " ".join(base).upper(), " ".join([*base, word()]), " ".join(base[:-1]), " ".join(edited(rng, base, max(1, size // 40)))]
        rows.append(" ".join([word() for _ in range(20)] + common))
    last = [word() for _ in range(200)]
    for _ in range(12):  # a chain in which the first and the last are far apart
        last = edited(rng, last, 3)
        rows.append(" ".join(last))
    centre = [word() for _ in range(300)]
    rows += [" ".join(edited(rng, centre, 6)) for _ in range(15)] + [" ".join(centre)]
    rows = [(i * 7 % 1009, t) for i, t in enumerate(rows)]
    assert result(spark, rows) == all_pairs(rows)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (5, "One  two"), (None, "one two"), (6, "a b c d e"), (6, "a b c d e"), (7, "x " * 3000), (8, "x " * 9)]
    assert result(spark, rows) == all_pairs(rows)
    assert result(spark, []) == []


def test_boundary_grows_with_the_lists():
    sizes = [cheapest_boundary(n) for n in (1, 10, 100, 10_000)]
    assert sizes == sorted(sizes) and sizes[0] >= 1 and sizes[-1] < 40
