"""Token counts of texts without spaces, made up for the test: such a text is one long piece."""

import os

import pytest
from tokenizers import Tokenizer

from basketlift.llm import token_counts


def test_long_pieces_stay_with_their_documents(spark, tokenizer_dir, monkeypatch):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    texts = ["漢字" * 3000, "漢字" * 3000, "x" * 64 + " short", "x" * 65 + " short", "a b"] * 3
    sent, plain = {}, token_counts.document_pieces
    monkeypatch.setattr(token_counts, "document_pieces", lambda rows, special, common: sent.update(common) or plain(rows, special, common))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.n_tokens for r in token_counts.token_counts(rows, path).collect()}
    library = Tokenizer.from_file(path)
    assert found == {i: len(library.encode(text, add_special_tokens=False).ids) for i, text in enumerate(texts)}
    assert sent and max(len(piece.encode()) for piece in sent) <= token_counts.COMMON_BYTES


@pytest.mark.parametrize("most,want", [(0, ""), (1, "a"), (2, "a"), (3, "abc"), (9, "abcd")])
def test_common_pieces_are_the_most_frequent(spark, monkeypatch, most, want):
    monkeypatch.setattr(token_counts, "COMMON", most)
    counted = spark.createDataFrame([("a", 900, 1), ("b", 50, 2), ("c", 50, 3), ("d", 1, 4), ("e" * 65, 5000, 5)], "piece string, n long, n_tokens long")
    assert "".join(sorted(token_counts.common_pieces(counted))) == want
