"""Gaps between two versions of a table against a plain computation."""

import math
import random
from collections import Counter

from kirana.operators.drift import column_drift


def present(values):
    return [v for v in values if v is not None and v == v]


def gap(old, new):
    old, new = present(old), present(new)
    if not old or not new:
        return None
    if isinstance(old[0], str):
        a, b = Counter(old), Counter(new)
        return sum(abs(a[x] / len(old) - b[x] / len(new)) for x in a | b) / 2
    return max(abs(sum(v <= x for v in old) / len(old) - sum(v <= x for v in new) / len(new)) for x in old + new)


def missing(values):
    return 100 * (len(values) - len(present(values))) / len(values) if values else None


def check(spark, old, new):
    schema = "price double, stars double, brand string, empty double"
    got = {r.column_name: r for r in column_drift(*(spark.createDataFrame(x, schema) for x in (old, new))).collect()}
    assert len(got) == 4
    for k, name in enumerate(("price", "stars", "brand", "empty")):
        a, b = ([row[k] for row in side] for side in (old, new))
        for have, want in zip(got[name][1:], (missing(a), missing(b), gap(a, b))):
            assert have == want or math.isclose(have, want, abs_tol=1e-12), name


def test_drift(spark):
    rng = random.Random(3)

    def rows(n, shift):
        return [(rng.choice([None, math.nan, 5.0, rng.gauss(shift, 2)]), float(rng.randint(1, 5)),
                 rng.choice(["a", "b", "", None, f"x{rng.randint(0, 9 + shift)}"]), None) for _ in range(n)]

    check(spark, rows(300, 0), rows(170, 1))
    check(spark, rows(20, 0), [])
    check(spark, [], [])
    same = rows(50, 0)
    check(spark, same, same)
