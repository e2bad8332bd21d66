"""Quality, language-model, mixing and sharding operators."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodtick.llm import entropy_balancing, extendible_shards, likelihood_rules, line_winnowing, ngram_scores, weak_labels
from moodtick.llm.elias_fano import EliasFano

from .conftest import prose


@pytest.mark.parametrize("count, universe", [(1, 10), (1000, 5000), (1000, 10**9), (500, 3)])
def test_elias_fano_finds_values_and_successors(count, universe):
    rng = np.random.default_rng(1)
    values = np.sort(rng.integers(0, universe, count)).astype(np.uint64)
    sequence, _ = EliasFano.read(np.concatenate([p.view("<u8") for p in EliasFano.build(values, universe).parts()]))
    wanted = np.append(rng.integers(0, universe, 300).astype(np.uint64), values[:50])
    place, equal = sequence.successor(wanted)
    assert (sequence.get(np.arange(count)) == values).all()
    assert (place == np.searchsorted(values, wanted)).all() and (equal == np.isin(wanted, values)).all()


def test_scores_equal_a_direct_bigram_model(documents):
    rows = [(r.doc_id, (r.text or "").encode().lower().split() + [None]) for r in documents.collect()]
    counts = Counter(w for i, ws in rows if i % 4 for w in ws)
    pairs = Counter(p for i, ws in rows if i % 4 for p in zip([None, *ws], ws))
    total, unknown = sum(counts.values()), sum(c == 1 for c in counts.values()) / (sum(counts.values()) + 1)
    share = lambda w: (1 - unknown) * counts[w] / total if counts[w] else unknown
    prior = ngram_scores.PRIOR
    found = {r.doc_id: r for r in ngram_scores.score_texts(documents, "doc_id % 4 != 0").collect()}
    for i, words in rows:
        r = found[i]
        assert (r.trained, r.n_tokens, r.train_tokens) == (i % 4 != 0, len(words), total)
        assert r.n_known == sum(counts[w] > 0 for w in words)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        direct = sum(math.log10((pairs[p] + prior * share(p[1])) / (counts[p[0]] + prior)) for p in zip([None, *words], words))
        assert r.score == pytest.approx(direct, abs=2e-4 * len(words))


def test_a_very_common_pair_is_spread_over_lookups(spark, monkeypatch):
    words = np.where(np.arange(40_000) % 4 < 3, 7, np.arange(40_000))
    pieces = list(ngram_scores.dealt_pairs(np.roll(words, 1), words, np.arange(40_000) // 100, 50))
    assert max(len(p["words"][0]) // 4 for p in pieces) <= 2 * 40_000 / 50
    assert sum(len(p["words"][0]) // 4 for p in pieces) == 40_000 and len({(*p["part"], *p["piece"]) for p in pieces}) == len(pieces)
    rows = [(i, "the the the the " * 200 + prose(i, 50)) for i in range(40)]
    texts = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    score = lambda: [r.score for r in ngram_scores.score_texts(texts, "doc_id % 4 != 0").orderBy("doc_id").collect()]
    whole = score()
    monkeypatch.setattr(ngram_scores, "PART_BYTES", 4000)
    assert score() == pytest.approx(whole)


def test_quality_rules_count_and_reject(spark):
    good = [(i, prose(i % 5, 200), 1) for i in range(40)]
    odd = [(100, None, 0), (101, "a b c d e a b c d e x <b>\nx\nx", 0), (102, "word " * 50, 0), (103, " ".join(f"q{i}###" for i in range(200)), 0)]
    df = spark.createDataFrame(good + odd, "doc_id long, text string, n_words int")
    ratios = likelihood_rules.log_ratios(df, df.where("n_words = 1"))
    found = {r.doc_id: r for r in likelihood_rules.quality_verdicts(df, ratios).collect()}
    assert all(found[i].kept for i in range(40)) and not any(found[i].kept for i in (100, 101, 102, 103))
    assert tuple(found[101])[1:7] == (14, 16, 2, 1, 10, True)
    assert found[102].n_repeat_words == 50 and not found[103].base_failed
    kept = likelihood_rules.keep_good_documents(df, ratios)
    assert kept.columns == df.columns and sorted(r.doc_id for r in kept.collect()) == list(range(40))


def test_trusted_documents_are_counted_up_to_the_bound(spark):
    df = spark.createDataFrame([(i, prose(i, 60)) for i in range(6)], "doc_id long, text string")
    first = df.orderBy(F.xxhash64("doc_id")).limit(2)
    bounded = likelihood_rules.log_ratios(df, df, most_trusted=2)
    assert bounded == likelihood_rules.log_ratios(df, first) != likelihood_rules.log_ratios(df, df)


def test_classifier_learns_faults_from_rules_alone(spark):
    # Made-up texts: prose with stops, and the same prose with one fault each.
    text = lambda i: prose(i, 120).replace("7 ", ". ")
    faults = [lambda t: t.replace(" ", "### "), lambda t: t.replace(" ", " | "), lambda t: t.upper().replace(" ", "!! ")]
    rows = [(i, faults[i % 3](text(i)) if i % 10 == 0 else text(i)) for i in range(400)] + [(400, None), (401, "")]
    found = {r.doc_id: r for r in weak_labels.judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(found) == 402
    assert sum(found[i].kept == (i % 10 != 0) for i in range(400)) >= 390


def test_targets_stop_at_the_cap_and_the_mix_comes_near(spark):
    rows = [(i, prose(i, 5 + i % 50), f"s{i % 4}" if i % 40 else None) for i in range(2000)] + [(2000, None, "t"), (2001, "", "t")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    found = entropy_balancing.mixed_documents(df).toPandas()
    own = found.fillna({"source": "~"}).groupby("source").agg(size=("size", "sum"), target=("target", "max"), taken=("taken", "sum"))
    assert own.target["~"] == pytest.approx(3 * own["size"]["~"]) or own.target["~"] < 3 * own["size"]["~"]
    assert own.target.sum() == pytest.approx(own["size"].sum()) and own.taken["t"] == 0
    assert (abs(own.taken - own.target) <= 0.02 * own.target + 1).all() and (found.taken <= 3 * found["size"]).all()
    again = entropy_balancing.mixed_documents(df.repartition(2)).toPandas()
    assert found.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    mix = entropy_balancing.repeat_documents(df)
    assert mix.columns == df.columns and mix.count() == found.copies.sum()


def test_shards_stay_within_the_limit_and_keep_equal_rows_together(spark):
    rows = [(i, prose(i, 10 + i % 30)) for i in range(500)] + [(7, prose(900 + i, 20)) for i in range(300)] + [(8, "x" * 9000)] * 2 + [(None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = extendible_shards.assign_shards(df, limit_bytes=4000).toPandas()
    sizes = found.assign(n=found.text.str.len().fillna(0)).groupby("shard").agg(n=("n", "sum"), told=("shard_bytes", "max"), texts=("text", "nunique"))
    assert len(found) == len(rows) and (sizes.n == sizes.told).all()
    assert sizes[sizes.n > 4000].n.tolist() == [18000] and sizes[sizes.n > 4000].texts.tolist() == [1]
    names = sorted(sizes.index)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))


def test_columns_named_like_internal_ones_pass_through(spark):
    # Made-up rows; the second repeats the first, so line dedup empties it.
    names = ["_runs", "_row", "_own", "_bits", "_copies", "runs", "row", "own", "copies", "place", "a.b"]
    df = spark.createDataFrame([(i, prose(3, 60), "s", *[f"{n}{i}" for n in names]) for i in range(2)], ["doc_id", "text", "source", *names])
    deduped = line_winnowing.drop_repeated_lines(df)
    for found in (deduped, entropy_balancing.repeat_documents(df), extendible_shards.assign_shards(df)):
        assert found.columns[:len(df.columns)] == df.columns
        assert {(r[0], *r[3:3 + len(names)]) for r in found.collect()} <= {(i, *[f"{n}{i}" for n in names]) for i in range(2)}
    assert sorted((r.doc_id, r.text != "", r.lines_removed) for r in deduped.collect()) == [(0, True, 0), (1, False, 1)]
