"""Vector codes against measuring the distance to every entry."""

import math

import numpy as np
import pytest

from boxstar.llm.vector_codes import SCALE, SlicedCodebook, compress_vectors

ROWS = "vec_id long, embedding array<float>, label int, code string, error int"


def test_nearest_entry_equals_measuring_all():
    rng = np.random.default_rng(3)
    for spread, n in ((2, 16), (5, 64), (3000, 16), (1, 1)):
        entries = rng.integers(-spread, spread + 1, (n, 8))
        parts = rng.integers(-2 * spread, 2 * spread + 1, (500, 8))
        code, distance = SlicedCodebook(entries).nearest(parts)
        all_distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
        assert (code == all_distances.argmin(axis=1)).all() and (distance == all_distances.min(axis=1)).all()


def expected(vectors, labels, n_parts=8, n_entries=16, rounds=6):
    """Codes, errors and label errors by plain Python, vectors in the order of their keys."""
    whole = [[math.floor(float(np.float32(x)) * SCALE) for x in v] for v in vectors]
    width = len(whole[0]) // n_parts
    cut = [[v[p * width:(p + 1) * width] for p in range(n_parts)] for v in whole]
    books = [[v[p] for v in cut[:n_entries]] for p in range(n_parts)]
    squared = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min((squared(part, e), i) for i, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            owned = {}
            for v in cut:
                owned.setdefault(nearest(v[p], book)[1], []).append(v[p])
            for i, parts in owned.items():
                book[i] = [sum(c) // len(parts) for c in zip(*parts)]
    best = [[nearest(v[p], books[p]) for p in range(n_parts)] for v in cut]
    errors = [sum(d for d, _ in b) for b in best]
    sums = {label: sum(e for e, other in zip(errors, labels) if other == label) for label in set(labels)}
    return [("".join(f"{i:02x}" for _, i in b), e, sums[label]) for b, e, label in zip(best, errors, labels)], books


@pytest.mark.parametrize("n", [5, 90])
def test_codes_equal_a_plain_version(spark, n):
    rng = np.random.default_rng(n)
    vectors = (rng.normal(size=(n, 16)) * 0.3).tolist()
    vectors[3] = vectors[1]  # a repeated vector
    labels = [None if i % 7 == 0 else i % 3 for i in range(n)]
    rows = [(i * 2, v, label, "x", 1) for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [None, [], [None] * 16, [math.nan] * 16, [0.1] * 15 + [math.inf], [0.1] * 15 + [None], [0.1] * 8]
    rows += [(i * 2 + 1, v, 1, None, None) for i, v in enumerate(odd)]
    result = compress_vectors(spark.createDataFrame(rows, ROWS).repartition(3))
    want, books = expected(vectors, labels)
    got = {r["vec_id"]: tuple(r)[1:] for r in result.codes.collect()}
    assert got == {i * 2: row for i, row in enumerate(want)}
    assert result.codebooks.tolist() == books


def test_no_vectors(spark):
    assert compress_vectors(spark.createDataFrame([], ROWS)).codes.count() == 0
    assert compress_vectors(spark.createDataFrame([(1, None, 1, "x", 1)], ROWS)).codes.count() == 0
