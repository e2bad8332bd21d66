"""SentencePiece ids, periodic runs and conversation trees against the library and brute force."""

import random
from hashlib import sha256

import numpy as np
from sentencepiece import SentencePieceProcessor

from moodtick.llm.conversation_tree import conversation_tree, ends_digest
from moodtick.llm.list_ranking import prefix_sums
from moodtick.llm.periodic_runs import collapse_runs, find_runs
from moodtick.llm.prefix_tokens import PrefixEncoder, decode_ids, default_model, encode_texts


def test_pieces_equal_those_of_the_library(spark, documents):
    model, rng = SentencePieceProcessor(model_file=default_model()), random.Random(3)
    parts = ["a", "th", "the", " ", "  ", "     ", "▁", "\n", "ing", "é", "日", "😀", "\0", "<0x0A>", "<s>", ".", "(", "12", "\t", "ﬁ"]
    made_up = [("".join(rng.choices(parts, k=rng.randrange(40))),) for _ in range(3000)] + [(" " * n,) for n in range(40)]
    texts = spark.createDataFrame([*made_up, (None,)], "text string").union(documents.select("text")).selectExpr("text as doc_id", "text", "1 as ids")
    coded = encode_texts(texts, default_model(), decoded=True).collect()
    assert len(coded) == texts.count()
    for row in coded:
        ids = model.encode(row.doc_id or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids) and row.decoded == model.decode(ids)
    assert encode_texts(texts.where("false"), default_model()).count() == 0


def test_any_ids_decode_as_in_the_library(spark):
    model, rng = SentencePieceProcessor(model_file=default_model()), random.Random(4)
    encoder = PrefixEncoder(default_model())
    for _ in range(3000):
        ids = [rng.choice([0, 1, 2, rng.randrange(3, 259), 259, rng.randrange(259, 32000)]) for _ in range(rng.randrange(8))]
        assert encoder.decode(np.array(ids, int)) == model.decode(ids)
    rows = spark.createDataFrame([(1, bytearray(np.array(ids, "<u4").tobytes())), (2, None)], "doc_id long, ids binary")
    assert {r.doc_id: r.text for r in decode_ids(rows, default_model()).collect()} == {1: model.decode(ids), 2: None}


def runs_by_brute_force(words, exponent=4, shortest=6):
    found = {}
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(shortest, exponent * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_equal_brute_force(spark):
    rng, texts = random.Random(5), [None, "", " \n", "one", "a " * 40, "x y " * 30 + "z", "a b\x0bb\x1fa " * 9]
    for _ in range(400):
        words = rng.choices("ab"[:rng.randint(1, 2)] + "c", k=rng.randrange(60))
        at, period = rng.randrange(60), rng.randint(1, 9)
        texts.append(" \t".join(words[:at] + words[at:at + period] * rng.randrange(9)))
    rows = spark.createDataFrame([(i % 300, i, t, 0) for i, t in enumerate(texts)], "doc_id long, key long, text string, runs int")
    found = {r.key: r for r in collapse_runs(rows, key="key").collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = [w for w in (text or "").replace("\t", " ").replace("\n", " ").replace("\x0b", " ").split(" ") if w]
        runs = runs_by_brute_force(words)
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert [tuple(r) for r in found[i].runs] == runs
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_long_runs_take_few_steps():
    long = 300_000
    for period in (1, 777):
        assert find_runs(np.arange(long) % period, np.array([long])).T.tolist() == [[0, long, period]]


def test_prefix_sums_follow_the_list(spark):
    order = random.Random(6).sample(range(500), 500)
    rows = [(a, b, a % 7, 1) for a, b in zip(order, [*order[1:], None])]
    sums = {r.id: (r.w, r.place) for r in prefix_sums(
        spark.createDataFrame(rows, "id long, next long, w long, place long"), ["w", "place"], rest=20).collect()}
    total = 0
    for place, element in enumerate(order):
        assert sums[element] == (total, place)
        total += element % 7


def test_tree_equals_brute_force(spark):
    """Made-up turns of few different texts, with one very long conversation, null fields, repeats and an empty conversation."""
    rng, rows = random.Random(7), []
    for c in range(60):
        rows += [(c * 3, t, rng.choice(["user", None, ""]), rng.choice(["hi", "hi", "yes é", None])) for t in range(rng.randrange(1, 7))]
    rows += [(500, t, "user", f"text {t % 3}") for t in range(300)] + [(501, None, "b", "x"), (501, 0, "a", "x"), (501, 0, "a", "x"), (None, 1, "a", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(7)
    tree = conversation_tree(turns, spark.createDataFrame([(900,), (3,)], "conv_id long"), rest=100)

    talks = {900: []}
    for c, t, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        talks.setdefault(c, []).append((role or "", text or ""))
    members = {}
    for c, turns_ in sorted(talks.items()):
        for d in range(len(turns_) + 1):
            members.setdefault(tuple(turns_[:d]), []).append(c)
    children = {node: [m for m in members if m and m[:-1] == node] for node in members}

    def below(node):
        leaves, saved = 0, (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        stack = [node]
        while stack:
            top = stack.pop()
            leaves += not children[top]
            saved += sum((len(members[m]) - 1) * len(m[-1][1]) for m in children[top])
            stack += children[top]
        return leaves, saved

    expected = {(own[0], len(node)): (members[node[:-1]][0] if node else None, len(own), len(children[node]), *below(node))
                for node, own in members.items()}
    found = tree.nodes.collect()
    assert {tuple(r[:2]): tuple(r[2:7]) for r in found} == expected and len(found) == len(expected)
    assert sorted(p for r in found for p in (r.enter, r.leave)) == list(range(2 * len(found)))
    ended = {(own[0], len(node)): [c for c in own if len(talks[c]) == len(node)] for node, own in members.items()}
    assert {tuple(r[:2]): r.ends_sha256 for r in ends_digest(tree.ends).collect()} == {
        k: sha256(",".join(map(str, v)).encode()).hexdigest() for k, v in ended.items() if v}
    assert conversation_tree(turns.where("false")).nodes.count() == 0
