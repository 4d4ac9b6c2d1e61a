"""Manifest proofs against a plain tree over rows made up for the test."""

import hashlib

import pytest

from launchsieve.llm.manifest import FIELDS, manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, arrived string, tree int, row int, digest int, place int"


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row):
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash("".join(levels[-1][i : i + 3])) for i in range(0, len(levels[-1]), 3)])
    return levels


def _path(levels, place):
    for level in levels[:-1]:
        first = place - place % 3
        yield "".join(level[first:place]), "".join(level[place + 1 : first + 3])
        place //= 3


def _expected(rows):
    by_source = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        by_source.setdefault(row[1], []).append(row)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_levels([_leaf(r[:5]) for r in by_source[s]]) for s in names]
    last = _levels([t[-1][0] for t in trees])
    out = []
    for k, (name, tree) in enumerate(zip(names, trees, strict=True)):
        for place, row in enumerate(by_source[name]):
            path = [*_path(tree, place), *_path(last, k)]
            folded = _leaf([*row[:4], row[5]])
            for left, right in path:
                folded = _hash(left + folded + right)
            proof = _hash("".join(left + right for left, right in path))
            root = last[-1][0]
            out.append((row[0], tree[0][place], tree[-1][0], root, proof, folded, folded == root))
    return out


def _rows(sizes):
    rows, n = [], 0
    for source, size in sizes:
        for _ in range(size):
            n += 1
            text = None if n % 11 == 0 else f"línea\n{n}" * (n % 4)
            damaged = text.replace("\n", "") if text and n % 2 else text
            rows.append((n, source, None if n % 5 else "xx", n, text, damaged))
    return rows


@pytest.mark.parametrize(
    "sizes",
    [[("a", 800), (None, 7), ("b", 1), ("é", 3), ("", 28)], [("only", 1)], [("only", 10)], [(f"s{k}", 1) for k in range(13)]],
)
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = _rows(sizes)
    rows.append((None, sizes[0][0], None, None, None, "x"))
    docs = spark.createDataFrame([(*r, 0, 0, 0, 0) for r in rows], SCHEMA).repartition(4)
    key = lambda r: (r[0] is None, r[0])
    assert sorted(map(tuple, manifest(docs, received="arrived").collect()), key=key) == sorted(_expected(rows), key=key)


def test_untouched_and_repeated_rows_are_verified(spark):
    rows = _rows([("a", 20), (None, 5)])
    docs = spark.createDataFrame([(*r, 0, 0, 0, 0) for r in rows + rows[:4]], SCHEMA)
    found = manifest(docs)
    assert found.count() == 29 and found.where("verified").count() == 29


def test_no_rows_give_no_proofs(spark):
    assert manifest(spark.createDataFrame([], SCHEMA).select(*FIELDS)).count() == 0
