"""Vector codes against a plain version that compares every part with every entry."""

import numpy as np
import pytest

from ledgerline.llm import codes


def plain(vectors, parts, entries, rounds):
    points = np.array(vectors).reshape(len(vectors), parts, -1)
    books = points[:entries].copy()

    def nearest():
        return np.stack([((points[:, p, None] - books[None, :, p]) ** 2).sum(2).argmin(1) for p in range(parts)], 1)

    for _ in range(rounds):
        entry = nearest()
        for p in range(parts):
            for k in range(len(books)):
                own = points[entry[:, p] == k, p]
                if len(own):
                    books[k, p] = own.sum(0) // len(own)
    entry = nearest()
    error = sum(((points[:, p] - books[entry[:, p], p]) ** 2).sum(1) for p in range(parts))
    return entry, error, books.transpose(1, 0, 2)


@pytest.mark.parametrize("spread", [3, 40, 3_000_000])
def test_codes_equal_a_plain_version(spark, spread):
    rng = np.random.default_rng(1)
    centres = rng.integers(-10 * spread, 10 * spread, (12, 8))
    vectors = (centres[rng.integers(0, 12, 500)] + rng.integers(-spread, spread, (500, 8))).tolist()
    rows = [(i, [x / 1024 for x in v], "a" if i % 3 else None) for i, v in enumerate(vectors)]
    found, books = codes.compress(spark.createDataFrame(rows, "vec_id long, vector array<double>, entry string"), parts=2, entries=16)
    entry, error, want = plain(vectors, 2, 16, 4)
    got = found.toDF("vec_id", "label", "entry", "error").orderBy("vec_id").collect()
    assert [r["entry"] for r in got] == entry.tolist() and [r["error"] for r in got] == error.tolist()
    assert (books == want).all()


def test_bounds_spare_comparisons_and_change_nothing():
    rng = np.random.default_rng(2)
    points = rng.integers(-50, 50, (2000, 4)) + rng.integers(0, 9, (2000, 1)) * 400
    history, state = [points[:9].copy()], [np.zeros(2000, np.int64), np.zeros(2000), np.zeros(2000, np.int64)]
    compared = []
    for _ in range(6):
        *state, own, full = codes.reassign(points, *state, history)
        far = codes.distances(points, history[-1])
        assert (state[0] == far.argmin(1)).all() and (own == far.min(1)).all()
        compared.append(full)
        means = [points[state[0] == k].sum(0) // max((state[0] == k).sum(), 1) if (state[0] == k).any() else history[-1][k] for k in range(9)]
        history.append(np.array(means))
    assert compared[0] == 2000 and compared[-1] < 500


def test_codes_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0, 2.0, 3.0], [1.0, 2.0], [1.0, 2.0], [0.5, -0.5]]
    rows = spark.createDataFrame([(i if i != 7 else 6, v) for i, v in enumerate(odd)] + [(None, [1.0, 2.0])], "vec_id long, vector array<double>")
    found, books = codes.compress(rows.where("vec_id is null or vec_id <> 5"), parts=2, entries=3)
    assert sorted((r["vec_id"] or -1, r["error"]) for r in found.collect()) == [(-1, 0), (6, 0), (6, 0), (8, 0)]
    assert codes.compress(rows.where("false"))[0].count() == 0
