"""Near-duplicate and repeated-line operators against brute force."""

import numpy as np

from moodtick.llm.components import connected_components
from moodtick.llm.line_winnowing import drop_repeated_lines
from moodtick.llm.simhash import drop_near_duplicates, fingerprint, fingerprint_links, near_duplicate_groups
from moodtick.llm.subspace_join import near_duplicate_vectors

from .conftest import prose


def smallest_reachable(n, linked):
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def test_components_of_a_path_a_star_and_a_ring(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(i, 200 + (i - 199) % 9) for i in range(200, 209)]
    found = connected_components(spark.createDataFrame([*links, (5, 5), (None, 3)], "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in found} == {
        **{i: 0 for i in range(1, 21)}, **{i: 100 for i in range(101, 140)}, **{i: 200 for i in range(201, 209)}}


def test_fingerprint_links_miss_no_pair(spark):
    rng = np.random.default_rng(5)
    seeds = rng.integers(0, 2**63, 40, dtype=np.uint64)
    near = [s ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, k).astype(np.uint64)) for s in seeds for k in (1, 2, 3, 4, 5)]
    prints = np.unique(np.concatenate([seeds, near]))
    rows = [(i, int(p)) for i, p in enumerate(prints.view(np.int64))]
    found = fingerprint_links(spark.createDataFrame(rows, "id long, fingerprint long"), 3).collect()
    pairs = [(i, j) for i in range(len(prints)) for j in range(i) if np.bitwise_count(prints[i] ^ prints[j]) <= 3]
    assert pairs and smallest_reachable(len(prints), [(r.a, r.b) for r in found]) == smallest_reachable(len(prints), pairs)


def test_near_duplicate_groups_and_survivors(documents):
    rows = near_duplicate_groups(documents).toPandas().sort_values("doc_id")
    prints = [fingerprint(r.text, 3, 42) for r in documents.orderBy("doc_id").collect()]
    assert rows.fingerprint.tolist() == [f"{p:016x}" for p in prints] and prints[0] == prints[1] == prints[2] == 0
    pairs = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    assert rows.component_id.tolist() == smallest_reachable(len(prints), pairs)
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(rows.component_id))


def test_vectors_link_exactly_from_the_cosine_on(spark):
    rng = np.random.default_rng(9)
    base = rng.standard_normal((40, 12))
    vectors = np.concatenate([base, base[:20] + rng.standard_normal((20, 12)) * 0.25, base[:10] * 3, -base[:3]])
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(100, None, 1), (101, [0.0] * 12, 1), (102, [float("nan")] * 12, 1), (103, [None] * 12, 1), (104, [], 1)]
    found = near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, id int")).toPandas().sort_values("vec_id")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    pairs = [(i, j) for i, j in np.argwhere(near) if i > j]
    assert found.n_links.tolist() == [*(near.sum(axis=1) - 1), 0, 0, 0, 0, 0]
    assert found.component_id.tolist() == [*smallest_reachable(len(vectors), pairs), 100, 101, 102, 103, 104]
    assert (found.kept == (found.vec_id == found.component_id)).all()


def test_very_short_vectors_link(spark):
    vectors = [[2.0], [0.5], [-1.0], [1.0, 2.0], [2.0, 4.1], [2.0, -1.0], [1.0, 0.0, 3.0], [1.1, 0.0, 3.0], [0.0, 1.0, 0.0]]
    found = near_duplicate_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>"))
    assert [r.component_id for r in found.orderBy("vec_id").collect()] == [0, 0, 2, 3, 3, 5, 6, 6, 8]


def test_later_passages_go_and_first_ones_stay(documents):
    before = {r.doc_id: r.text for r in documents.collect()}
    result = drop_repeated_lines(documents)
    after = {r.doc_id: r.text for r in result.collect()}
    assert result.columns == [*documents.columns, "lines_removed"]
    assert after[5] == "" and after[8] == "A new start\nshort end" and after[10] == "A last line"
    assert all(after[i] == before[i] for i in before if i not in (5, 8, 10))
    assert drop_repeated_lines(documents.where("false")).count() == 0


def test_passages_go_whatever_else_their_lines_occur_in(spark):
    """Made-up lines, a few of them very frequent, against every stretch of 50 words compared with all earlier ones."""
    rng = np.random.default_rng(4)
    lines = [prose(500 + i, n) for i, n in enumerate([15, 30, 15, 8, 22, 41, 3, 55, 12, 27])]
    frequent = [[prose(600 + i, 20), lines[1], prose(700 + i, 20)] for i in range(20)]
    passages = [[prose(800 + i, 9), *lines[:3], prose(900 + i, 9)] for i in range(3)]
    mixed = [[lines[i] for i in rng.integers(0, len(lines), 12)] for _ in range(40)]
    texts, seen, expected = frequent + passages + mixed, set(), []
    for text in texts:
        gone = set()
        for i in range(len(text)):
            for j in range(i + 1, len(text) + 1):
                if len(" ".join(text[i:j]).split()) >= 50:
                    if tuple(text[i:j]) in seen:
                        gone |= set(range(i, j))
                    seen.add(tuple(text[i:j]))
        expected.append("\n".join(line for i, line in enumerate(text) if i not in gone))
    rows = [(i, "\n".join(text)) for i, text in enumerate(texts)]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert expected[21] == "\n".join([passages[1][0], passages[1][-1]])
    assert [r.text for r in found] == expected
