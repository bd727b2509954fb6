"""Columns that the corpus queries add to their operators' results."""

from __future__ import annotations

from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from retentia.llm import queries


def test_checksums_of_packed_pieces(spark, small_dir):
    encoder = Tokenizer.from_str(queries.tokenizer_file(queries.PACKING_TOKENIZER))
    texts = {r["doc_id"]: r["text"] or "" for r in queries.read_table(spark, small_dir, "documents").collect()}
    ids = {i: np.array([*encoder.encode(text, add_special_tokens=False).ids, 1], "<u4") for i, text in texts.items()}
    rows = queries.packed_sequences(spark, small_dir).collect()
    assert {r["doc_id"] for r in rows} == set(texts)
    for r in rows:
        assert r["ids_crc32"] == crc32(ids[r["doc_id"]][r["start"] : r["start"] + r["length"]].tobytes())


def test_held_out_documents(spark, small_dir):
    for query, folds, fold in ((queries.document_languages, 4, 2), (queries.language_model_scores, 5, 1)):
        rows = query(spark, small_dir).select("doc_id", "held_out").collect()
        assert rows and all(r["held_out"] == (crc32(str(r["doc_id"]).encode()) % folds == fold) for r in rows)
