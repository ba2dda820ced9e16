from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from shoplake.operators.dependencies import breaking_rows, column_dependencies


def slow(rows, columns):
    """All dependencies, by grouping rows in Python."""
    def judged(own, other):
        groups = defaultdict(Counter)
        for r in rows:
            groups[tuple(str(r[i]) for i in own)][str(r[other])] += 1
        groups = [g for g in groups.values() if sum(g.values()) > 1]
        checked, values = sum(sum(g.values()) for g in groups), sum(groups, Counter())
        exceptions = sum(sum(g.values()) - max(g.values()) for g in groups)
        base = checked - max(values.values(), default=0)
        return (checked, exceptions) if base > 0 and 10 * exceptions <= base else None

    places, found = range(len(columns)), {}
    for size in (1, 2):
        for own in combinations(places, size):
            for other in set(places) - set(own):
                if not any(((i,), other) in found for i in own) and (result := judged(own, other)):
                    found[own, other] = result
    return {(",".join(columns[i] for i in own), columns[other], *r) for (own, other), r in found.items()}


@pytest.mark.parametrize("seed", range(3))
def test_dependencies_equal_those_of_a_search_in_python(spark, seed):
    rnd, columns = random.Random(seed), ["a", "b", "c", "d", "e"]
    rows = []
    for i in range(300):
        a, b = rnd.choice([1, 2, 3, 4, None]), rnd.choice("xyz")
        fault = rnd.random() < 0.02
        rows.append((a, b, float("nan") if a == 2 else float(a or 0) + fault, f"{a}{b}" if not fault else "?", rnd.randint(0, 200), i))
    table = spark.createDataFrame(rows, "a int, b string, c double, d string, e int, row int").repartition(3)
    found, holding = column_dependencies(table, columns)
    found = {tuple(r) for r in found.collect()}
    assert found == slow(rows, columns) and len(found) > 2
    breaking = Counter((r.determinant, r.dependent) for r in breaking_rows(table, columns, holding, ["row"]).collect())
    assert breaking == Counter({(own, other): n for own, other, _, n in found if n})

    # Values with more rows than a task takes are counted otherwise.
    few, again = column_dependencies(table, columns, task_rows=20)
    assert {tuple(r) for r in few.collect()} == found
    split = Counter((r.determinant, r.dependent) for r in breaking_rows(table, columns, again, ["row"], task_rows=20).collect())
    assert split == breaking


def test_tables_without_dependencies(spark):
    for rows in ([], [(1, 2)], [(1, 2), (1, 2)]):
        found, holding = column_dependencies(spark.createDataFrame(rows, "a int, b int"), ["a", "b"])
        assert found.count() == 0 and breaking_rows(spark.createDataFrame(rows, "a int, b int"), ["a", "b"], holding, ["a"]).count() == 0
