import hashlib
import os

import numpy as np
import pytest

from hearthbook.llm import bpe
from hearthbook.llm.queries import tokenizer_definition

ODD = ["a   b", "  x  \n\n y ", "", None, "<|endoftext|> hi<|endoftext|>", "it's  3.5\t\tok   z", "\n", "a\x1c  b\u0085  c",
       "é  \n q", "word " * 30_000, "𝄞𝄞 　\n 漢字  カナ", "same text", "same text"]


@pytest.mark.parametrize("cut_bits", [0, 2])
def test_ids_and_text_equal_the_tokenizer(texts, cut_bits):
    from tokenizers import Tokenizer

    definition = tokenizer_definition()
    whole = Tokenizer.from_str(definition)
    rows = list(enumerate(ODD))
    encoded = bpe.decode_ids(bpe.encode_texts(texts(rows), definition, cut_bits=cut_bits), definition)
    assert encoded.columns == ["doc_id", "text", "lang", "source", "n_chars", "ids", "decoded"]
    got = {r.doc_id: r for r in encoded.collect()}
    for i, text in rows:
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids
        assert got[i].decoded == whole.decode(ids, skip_special_tokens=False)
    digests = {r.doc_id: r for r in bpe.token_digests(encoded).collect()}
    assert digests[0].ids_sha256 == hashlib.sha256(got[0].ids).hexdigest() and digests[2].n_tokens == 0


def test_a_full_store_starts_anew(texts):
    definition = tokenizer_definition()
    rows = [(i, f"number {i} of many words {i * 7}") for i in range(50)]
    small = bpe.encode_texts(texts(rows), definition, max_chunks=5).select("doc_id", "ids").collect()
    assert sorted(small) == sorted(bpe.encode_texts(texts(rows), definition).select("doc_id", "ids").collect())


def test_empty_table(texts):
    assert bpe.encode_texts(texts([]), tokenizer_definition()).count() == 0
    assert "TOKENIZER_DIR" in os.environ
