"""Alias lookups and alias graphs on hand-built alias tables."""

import random

import pytest

from procurelens.operators.aliases import (
    alias_chain_closure,
    alias_conflicts,
    name_clusters,
    normalize_names,
)

# Invented alias rows: a chain, a variation with two canonical names, a cycle,
# a self-mapping, a repeated row and half-empty rows.
ALIASES = [
    ("B", "A"), ("C", "B"),          # A -> B -> C
    ("X", "M"), ("Y", "M"),          # M has two canonical names
    ("Q", "P"), ("P", "Q"),          # P <-> Q cycle
    ("Q", "R"),                      # R -> Q, which only cycles
    ("S", "S"),                      # self-mapping
    ("C", "B"),                      # repeated row
    (None, "Z"), ("W", None),
]


def mark(v):
    return "~" if v is None else v


def aliases_df(spark):
    return spark.createDataFrame(ALIASES, "ORG_NAME string, ORG_NAME_VARIATION string")


def test_lookup_is_single_hop_and_multiplies_rows(spark):
    facts = spark.createDataFrame([("A",), ("B",), ("M",), ("Z",), (None,), ("",)], "name string")
    got = sorted((mark(r[0]), mark(r[1])) for r in
                 normalize_names(facts, "name", aliases_df(spark), "norm").collect())
    assert got == sorted([("A", "B"), ("B", "C"), ("B", "C"), ("M", "X"), ("M", "Y"), ("Z", "Z"),
                          ("~", "~"), ("", "")])


def test_conflicts(spark):
    got = [tuple(r) for r in alias_conflicts(aliases_df(spark)).collect()]
    assert got == [("M", 2, 2)]


def test_chain_closure(spark):
    got = {(r[0], r[1]): r[2] for r in alias_chain_closure(aliases_df(spark)).collect()}
    assert got == {("A", "C"): 2, ("B", "C"): 1, ("M", "X"): 1, ("M", "Y"): 1}


def test_clusters(spark):
    got = {r[0]: (r[1], r[2]) for r in name_clusters(aliases_df(spark)).collect()}
    assert got["A"] == ("A", 3) and got["C"] == ("A", 3)
    assert got["M"] == ("M", 3) and got["Y"] == ("M", 3)
    assert got["R"] == ("P", 3)
    assert got["S"] == ("S", 1) and got["Z"] == ("Z", 1) and got["W"] == ("W", 1)
    assert len(got) == 12


def test_clusters_follow_long_chains(spark):
    chain = [(f"n{i:04}", f"n{i + 1:04}") for i in range(1000)]
    got = name_clusters(spark.createDataFrame(chain, "ORG_NAME string, ORG_NAME_VARIATION string")).collect()
    assert len(got) == 1001 and {(r.cluster, r.cluster_size) for r in got} == {("n0000", 1001)}


def plain_closure(links: list[tuple[str, str]]) -> set[tuple[str, str, int]]:
    """Breadth-first search from every variation."""
    following: dict = {}
    for canonical, variation in links:
        if canonical != variation:
            following.setdefault(variation, set()).add(canonical)
    found = set()
    for start in following:
        seen, frontier, hops = {start}, {start}, 0
        while frontier:
            found |= {(start, name, hops) for name in frontier if name not in following}
            frontier = {x for name in frontier for x in following.get(name, ())} - seen
            seen, hops = seen | frontier, hops + 1
    return found


@pytest.mark.parametrize("seed", range(4))
def test_chain_closure_equals_a_search_from_every_name(spark, seed):
    """Random links with forks, cycles and self-mappings, and a chain of 70 names."""
    dice = random.Random(seed)
    links = [(f"n{dice.randrange(60)}", f"n{dice.randrange(60)}") for _ in range(dice.choice([20, 45, 70]))]
    links += [(f"c{i + 1}", f"c{i}") for i in range(70)] + [("n3", "c70"), ("x", "y"), ("y", "x"), ("x", "z"), ("s", "s")]
    rows = alias_chain_closure(spark.createDataFrame(links, "ORG_NAME string, ORG_NAME_VARIATION string")).collect()
    assert len(rows) == len(set(rows))
    assert {tuple(row) for row in rows} == plain_closure(links)
