"""Joins and components of small tables in which a third of the rows or more share one key."""

import random

from huddle.llm.components import connected_components
from huddle.llm.staging import Scratch, join_groups


def test_groups_meet_their_rows(spark):
    rows = [("hot", k) for k in range(3000)] + [(f"key {k % 2500}", k) for k in range(5000)] + [("alone", 1), ("alone", 1), (None, 2)]
    table = spark.createDataFrame(rows, "key string, value int")
    groups = table.where("key <> 'key 7'").groupBy("key").count()
    expected = sorted(map(str, table.join(groups, "key").collect()))
    joined = join_groups(table, groups, ["key"], "count")
    assert sorted(map(str, joined.collect())) == expected and len(expected) == 8000
    assert join_groups(table, groups.limit(0), ["key"], "count").collect() == []


def test_components_with_hubs(spark):
    dice = random.Random(4)
    names = dice.sample(range(10**6), 6000)
    links = [(names[0], x) for x in names[1:2000]] + [(x, names[2500]) for x in names[2000:3000]]
    links += list(zip(names[3000:3040], names[3001:3041])) + [(names[3040], names[10]), (names[5], names[5]), (names[0], names[1])]
    links += [(x, y) for x, y in zip(names[4000::2], names[4001::2])]
    root = {x: x for link in links for x in link}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for u, v in links:
        a, b = sorted((find(u), find(v)))
        root[b] = a
    found = connected_components(spark.createDataFrame(links, "u long, v long"), Scratch(spark, "hubs")).collect()
    assert len(found) == len(root) and {r["node"]: r["root"] for r in found} == {x: find(x) for x in root}
