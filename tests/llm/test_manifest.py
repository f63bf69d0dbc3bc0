"""The Merkle manifest against one computed tree by tree in plain Python."""

import zlib
from hashlib import sha256

import pytest

from cuvee.llm import manifest


def sha(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """The root over some nodes, and each node's siblings from the bottom up."""
    proofs, at = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for start in range(0, len(nodes), 16):
            run = nodes[start : start + 16]
            for i in range(len(run)):
                for leaf in at[start + i]:
                    proofs[leaf].append(("".join(run[:i]), "".join(run[i + 1 :])))
        at = [sum(at[s : s + 16], []) for s in range(0, len(nodes), 16)]
        nodes = [sha(*nodes[s : s + 16]) for s in range(0, len(nodes), 16)]
    return nodes[0], proofs


def brute_force(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    tops = {s: climb([leaf_of(r) for r in groups[s]]) for s in order}
    root, upper = climb([tops[s][0] for s in order])
    want = {}
    for source, above in zip(order, upper):
        for row, below in zip(groups[source], tops[source][1]):
            proof = below + above
            leaf = leaf_of(row)
            changed = zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[4] is not None
            folded = leaf_of((*row[:4], "".join(c.lower() if c.isascii() else c for c in row[4]))) if changed else leaf
            for before, after in proof:
                folded = sha(before, folded, after)
            want[row[0]] = (leaf, tops[source][0], root, sha(*(b + a for b, a in proof)), folded, folded == root)
    return want


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string, tree string"


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 17, None: 1, "": 16}, {None: 300, "b": 3, "é": 2, "B": 1, **{f"s{i}": 1 for i in range(20)}}])
def test_manifest_equals_trees_built_one_by_one(spark, scratch, sizes):
    texts = ["Some Text", None, "", "ÀB漢字\n", "lower"]
    sources = [s for s, n in sizes.items() for _ in range(n)]
    rows = [(i * 7 % 1009 - 5, s, None if i % 3 else "en", i if i % 4 else None, texts[i % 5]) for i, s in enumerate(sources)]
    spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    found = {r[0]: tuple(r)[1:] for r in manifest.document_manifest(spark, scratch).collect()}
    assert found == brute_force(rows)


def test_manifest_of_no_rows_and_of_repeated_ids(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/none/documents.parquet")
    assert manifest.document_manifest(spark, f"{scratch}/none").isEmpty()
    rows = [(i, "s", "en", 1, t, "x", "y") for i, t in [(None, "a"), (1, "a"), (1, "a"), (1, "b"), (None, None)]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/twice/documents.parquet")
    found = manifest.document_manifest(spark, f"{scratch}/twice").collect()
    assert len(found) == 5 and len({r.root for r in found}) == 1 and sum(r.verified for r in found) >= 4
