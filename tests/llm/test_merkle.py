"""The Merkle manifest against a plain one, on small made-up tables with odd rows."""

import hashlib

from pyspark.sql import functions as F

from legwork.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string, place string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row, text):
    values = [*row[:4], text]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(hashes):
    out = [hashes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i : i + 3]) for i in range(0, len(out[-1]), 3)])
    return out


def plain_manifest(rows, received):
    """Per row: leaf, subroot, root, proof, folded root."""
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, plain_leaf(row, row[4]), plain_leaf(row, received(row[4]))))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels([leaf for *_, leaf, _ in sorted(by_source[s])]) for s in names}
    top = levels([trees[s][-1][0] for s in names])
    out = []
    for j, s in enumerate(names):
        for i, (known, doc_id, leaf, carried) in enumerate(sorted(by_source[s])):
            siblings = []
            for tree, k in ((trees[s], i), (top, j)):
                for level in tree[:-1]:
                    run, at = level[k // 3 * 3 : k // 3 * 3 + 3], k % 3
                    siblings += run[:at] + run[at + 1 :]
                    carried = digest(*run[:at], carried, *run[at + 1 :])
                    k //= 3
            out.append((doc_id if known else None, leaf, trees[s][-1][0], top[-1][0], digest(*siblings), carried, carried == top[-1][0]))
    return out


def check(spark, rows):
    docs = spark.createDataFrame([(*r, "mine", "mine") for r in rows], SCHEMA)
    received = F.translate("text", "\n", "")
    leaves = docs.select("*", merkle.leaf_hash(F.col("text")).alias("leaf"), merkle.leaf_hash(received).alias("received"))
    got = merkle.checked(leaves).select("doc_id", "leaf", "subroot", "root", "proof", "folded_root", "verified").collect()
    want = plain_manifest(rows, lambda t: t and t.replace("\n", ""))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    return got


def test_manifest_of_odd_rows(spark):
    # More rows than one block of four levels holds, in one source; others with one row, none and a few.
    rows = [(i, "big", "en", i, f"text {i}" + "\n" * (i % 5 == 0)) for i in range(300)]
    rows += [(1000, None, None, None, None), (1001, "", "de", 0, ""), (1002, "ß", "de", 3, "ünï\ncode " * 5000), (None, "ß", None, 1, "a\nb")]
    rows += [(2000 + i, f"s{i}", "en", 1, "x") for i in range(4)]
    got = check(spark, rows)
    assert sum(not r.verified for r in got) == 62


def test_equal_rows_are_leaves_of_their_own(spark):
    check(spark, [(1, "a", "en", 1, "x"), (1, "a", "en", 1, "x"), (1, "a", "en", 1, "y\n")])


def test_one_row_and_none(spark):
    [only] = check(spark, [(1, "a", "en", 1, "x")])
    assert only.leaf == only.root and only.verified
    empty = spark.createDataFrame([], SCHEMA).select("*", F.lit("").alias("leaf"), F.lit("").alias("received"))
    assert merkle.checked(empty).count() == 0
