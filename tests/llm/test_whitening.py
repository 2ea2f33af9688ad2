"""Whitening against plain exact arithmetic. Vectors are made up for these tests."""

import random
from fractions import Fraction

import numpy as np
import pytest

from shelfwright.llm.whitening import whiten

SCHEMA = "vec_id long, vector array<bigint>, n string"


def plain_covariance(rows):
    n, width = len(rows), len(rows[0])
    mean = [Fraction(sum(r[i] for r in rows), n) for i in range(width)]
    away = [[r[i] - mean[i] for i in range(width)] for r in rows]
    return mean, np.array([[float(sum(a[i] * a[j] for a in away) / n) for j in range(width)] for i in range(width)])


@pytest.mark.parametrize("offset, spread", [(0, 40), (10**6 + 3, 5), (-(2**40), 2**33)])
def test_same_as_plain_arithmetic(spark, offset, spread):
    rng = random.Random(spread)
    rows = []
    for i in range(300):
        a, b, c = (rng.randint(-spread, spread) for _ in range(3))
        rows.append((i, [offset + 3 * a, offset - a + b, 2 * b + c, c, offset], "x"))
    rows += [(1000 + i, rows[7][1], "x") for i in range(200)] + [(7, rows[7][1], "x"), (None, rows[8][1], "x")]
    odd = [(3000, None, "x"), (3001, [1, None, 2, 3, 4], "x"), (3002, [1, 2], "x"), (3003, [], "x")]
    got = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5)).collect()

    distinct = sorted({tuple(r[1]) for r in rows})
    mean, covariance = plain_covariance(distinct)
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1][:3], directions[:, ::-1][:, :3]
    # The last dimension is constant and the others depend on three numbers, so three components have variance.
    assert len(got) == 3 * len(rows)
    by_id = {(r["vec_id"], r["component"]): r for r in got}
    signs = {}
    for vec_id, vector, _ in rows:
        away = np.array([float(x - m) for x, m in zip(vector, mean)])
        exact = sum((len(distinct) * x - sum(r[i] for r in distinct)) ** 2 for i, x in enumerate(vector))
        for k in range(3):
            row = by_id[vec_id, k + 1]
            assert row["n"] == len(distinct) and row["deviation"] == min(exact, 2**63 - 1)
            want = away @ directions[:, k] / np.sqrt(variances[k])
            if abs(want) > 0.1:
                signs.setdefault(k, np.sign(want * row["whitened"]))
            assert row["whitened"] * signs.get(k, 1) == pytest.approx(want, abs=1e-6) or k not in signs
            assert row["explained"] == pytest.approx(variances[k] / np.trace(covariance), rel=1e-6)
            assert row["identity_error"] < 1e-9


def test_tables_without_variance(spark):
    for rows in ([], [(1, [1, 2], "x")], [(1, [1, 2], "x"), (2, [1, 2], "x")], [(1, [], "x"), (2, None, "x")]):
        assert whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
    (a, b) = whiten(spark.createDataFrame([(1, [0], "x"), (2, [4], "x")], SCHEMA)).orderBy("vec_id").collect()
    assert (a["deviation"], a["explained"], abs(a["whitened"])) == (16, 1.0, 1.0) and a["whitened"] == -b["whitened"]
