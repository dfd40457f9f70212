"""Customers by similar name against a comparison of all names with all others."""

import unicodedata
from collections import Counter, defaultdict

import pytest

from ledgerline.operators.customers import linked_groups
from ledgerline.plans import worklists
from ledgerline.plans.workspace import Workspace
from ledgerline.specs import INVOICES, QUOTES, TESTS


def runs(name):
    form = "".join(c for c in unicodedata.normalize("NFD", name or "") if c.isalpha() or c.isdecimal()).lower()
    return form and {form[i : i + 3] for i in range(max(len(form) - 2, 1))}


def least(links, node):
    seen, todo = {node}, [node]
    while todo:
        for other in links[todo.pop()] - seen:
            seen.add(other)
            todo.append(other)
    return min(seen)


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_customers_equal_all_pairs(spark, request, which):
    tables = request.getfixturevalue(which)
    ws = Workspace(spark, tables, "test_customers")
    rows = [(s.name, r[0], not r[1]) for s in (INVOICES, QUOTES, TESTS) for r in ws.raw_master(s).select(s.customer, "note").collect()]
    pieces = {name: runs(name) for _, name, _ in rows if runs(name)}
    links = defaultdict(set)
    for a, x in pieces.items():
        for b, y in pieces.items():
            if 10 * len(x & y) >= 7 * len(x | y):
                links[a].add(b)
    want = defaultdict(Counter)
    for dataset, name, bare in rows:
        if name in pieces:
            want[least(links, name)].update({dataset: 1, "uncontacted": bare, ("spelling", name): 1})
    got = {r["customer"]: r for r in worklists.customers_by_similar_name(spark, tables).collect()}
    assert set(got) == set(want) and any(len(r["spellings"]) > 1 for r in got.values())
    for name, found in got.items():
        assert found["spellings"] == sorted(k[1] for k in want[name] if isinstance(k, tuple))
        assert all(found[c] == want[name][c] for c in ("invoices", "quotes", "tests", "uncontacted"))


def test_long_chains_are_one_group(spark, tmp_path):
    pairs = [(i, i + 1) for i in range(1, 60)] + [(100, 101)]
    got = dict(map(tuple, linked_groups(spark.createDataFrame(pairs, "a int, b int"), str(tmp_path / "g")).collect()))
    assert got == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100}
