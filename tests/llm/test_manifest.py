"""The dataset manifest against a plain tree of hashes over the same rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pluvio.llm.manifest import check_rows, row_digest

SCHEMA = "key long, lang string, text string, at int, tree string"


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(leaves):
    """The root of some leaves, and for each leaf its way up: (siblings before, siblings after) by level."""
    ways, level, places = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for leaf, p in enumerate(places):
            run = level[p // 2 * 2 : p // 2 * 2 + 2]
            ways[leaf].append((run[: p % 2], run[p % 2 + 1 :]))
        level = [_hash(*level[i : i + 2]) for i in range(0, len(level), 2)]
        places = [p // 2 for p in places]
    return level[0], ways


def _expected(rows, presented):
    """{(lang, key, leaf): (subroot, root, proof, folded root)} by the definition."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = {row: _hash(written(row[0]), written(row[2])) for row in rows}
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0], leaf[r]))
        trees[name] = _tree([leaf[r] for r in groups[name]])
    root, over = _tree([trees[n][0] for n in names])
    found = {}
    for name, above in zip(names, over):
        for row, way in zip(groups[name], trees[name][1]):
            way, digest = way + above, presented(row) or leaf[row]
            for before, after in way:
                digest = _hash(*before, digest, *after)
            found[row[0], leaf[row]] = (trees[name][0], root, _hash(*[x for b, a in way for x in b + a]), digest, digest == root)
    return found


@pytest.mark.parametrize("height", [1, 2, 10])
def test_every_row_folds_to_the_root_of_a_plain_tree(spark, height):
    sizes = {"en": 21, "é": 8, None: 5, "": 1, "z": 3}
    rows = [(i * 5 - 9, lang, f"{lang} {i} ü", 1, "x") for lang, n in sizes.items() for i in range(n)]
    rows = [(k + 1000 * (lang == "en"), lang, text, *rest) for k, lang, text, *rest in rows]
    rows += [(7777, "en", None, 1, "x"), (7777, "en", "", 1, "x"), (None, "en", "no id", 1, "x")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    changed = F.when(F.col("key") % 3 == 0, F.sha2(F.lit("changed"), 256))
    found = check_rows(table, "key", "lang", row_digest(F.col("key"), F.col("text")), changed, height)
    wrong = lambda r: _hash("changed") if r[0] is not None and r[0] % 3 == 0 else None
    assert {(r.key, r.leaf): tuple(r)[2:] for r in found.collect()} == _expected(rows, wrong)


def test_blocks_do_not_show_in_the_digests_and_copies_are_leaves_of_their_own(spark):
    table = spark.range(3000).selectExpr("id % 2990 AS key", "CAST(NULL AS string) AS lang")
    checked = check_rows(table, "key", "lang", row_digest(F.col("key")), row_digest(F.col("key"))).collect()
    keys = sorted(i % 2990 for i in range(3000))
    assert len(checked) == 3000 and all(r.verified for r in checked)
    assert {r.root for r in checked} == {_tree([_hash(f"{len(str(k))}:{k}") for k in keys])[0]}


def test_an_empty_table_and_a_lone_row(spark):
    digest = row_digest(F.col("key"), F.col("text"))
    assert check_rows(spark.createDataFrame([], SCHEMA), "key", "lang", digest, digest).count() == 0
    (row,) = check_rows(spark.createDataFrame([(1, "en", None, 1, "x")], SCHEMA), "key", "lang", digest, digest).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == _hash("1:1", "-") and row.proof_sha256 == _hash("")
