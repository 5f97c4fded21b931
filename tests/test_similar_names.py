"""Names with typing errors against a plain comparison of all pairs."""

from __future__ import annotations

import random

from tablelab.operators.similar_names import nearest_names


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_nearest_names_equal_all_pairs(spark):
    rng = random.Random(5)
    names = ["", "a", "é", "ab", "Müller, Ruiz", "Muller, Ruiz", "\U0001f600x", " a"]
    names += ["".join(rng.choices("abé ", k=rng.randint(0, 7))) for _ in range(80)]
    typed = [(i, rng.choice(names) if i % 2 else "".join(rng.choices("abé ", k=rng.randint(0, 8)))) for i in range(150)]
    typed.append((150, None))
    known = spark.createDataFrame([(n,) for n in [*names, *names[:9], None]], "company string")
    got = nearest_names(spark.createDataFrame(typed, "id long, typed string"), known, "typed", "company").collect()
    want = set()
    for i, name in typed:
        if name is not None:
            away = {n: _distance(name, n) for n in set(names)}
            least = min(away.values())
            want |= {(i, name, n, d) for n, d in away.items() if d == least <= 2}
    assert len(got) == len(want) and {(r.id, r.typed, r.company, r.distance) for r in got} == want
