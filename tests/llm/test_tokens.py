"""Packing and token files against the tokenizer itself."""

import zlib

import numpy as np
from tokenizers import Tokenizer

from moodtick.llm.packing import Limits, pack_examples, pack_texts
from moodtick.llm.storage import new_folder
from moodtick.llm.token_index import PerfectHash, read_documents, write_token_files


def ids_of(documents, tokenizer):
    model = Tokenizer.from_file(tokenizer)
    return {r.doc_id: np.array(model.encode(r.text or "", add_special_tokens=False).ids + [1], "<u4") for r in documents.collect()}


def test_every_id_lies_in_one_piece_of_a_full_sequence(documents, tokenizer):
    ids, pieces = ids_of(documents, tokenizer), pack_texts(documents, tokenizer, with_ids=True).toPandas()
    assert set(pieces.doc_id) == set(ids)
    for key, own in pieces.sort_values("start").groupby("doc_id"):
        assert np.array_equal(np.concatenate(own.ids.tolist()), ids[key])
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and set(own.doc_tokens) == {len(ids[key])}
        assert all(zlib.crc32(np.array(i, "<u4")) == c for i, c in zip(own.ids, own.ids_crc32))
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
        assert own.length.sum() in {2**i for i in range(12)}


def test_examples_stay_whole_and_within_all_limits(spark):
    rows = [(i, 1 + i * 37 % 90, i * 17 % 50) for i in range(300)] + [(300, 500, 1), (301, None, None)]
    limits = Limits(tokens=100, segments=3, loss_tokens=60)
    packed = pack_examples(spark.createDataFrame(rows, "k long, n long, loss long"), "k", "n", "loss", limits).toPandas()
    packed["loss"] = packed.k.map({k: loss or 0 for k, _, loss in rows})
    assert sorted(packed.k) == [k for k, *_ in rows] and packed[~packed.fits].k.tolist() == [300]
    sums = packed[packed.fits].groupby("sequence_id").agg(n=("n_tokens", "sum"), k=("k", "size"), loss=("loss", "sum"))
    assert sums.n.max() <= 100 and sums.k.max() <= 3 and sums.loss.max() <= 60


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.random.default_rng(3).integers(-2**62, 2**62, 5000)
    assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(5000))


def test_token_files_read_back_in_key_order(spark, documents, tokenizer):
    ids, folder, at = ids_of(documents, tokenizer), new_folder(spark, "test"), 0
    found = read_documents(write_token_files(documents, folder, tokenizer), folder).toPandas().sort_values("doc_id")
    assert found.doc_id.tolist() == sorted(ids)
    for row in found.itertuples():
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(ids[row.doc_id]), zlib.crc32(ids[row.doc_id]))
        at += row.n_tokens


def test_no_documents_give_no_pieces_and_no_files(spark, documents, tokenizer):
    none, folder = documents.where("false"), new_folder(spark, "test")
    assert pack_texts(none, tokenizer).count() == 0
    assert read_documents(write_token_files(none, folder, tokenizer), folder).count() == 0
