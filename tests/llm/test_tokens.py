import os
import random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from rows import by_id, documents, prose
from tokenizers import Tokenizer

from siteledger.llm.piece_codec import codec, decode_documents, encode_documents
from siteledger.llm.token_counts import count_tokens, frequent_lengths

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of vocabularies")
PIECES, BYTES = os.path.join(FOLDER or "", "piece_bpe_32k.model"), os.path.join(FOLDER or "", "byte_bpe_50k.json")
ODD = ["", None, " ", "\n", "  a  b ", "a\n\n  b", "<s> x </s>", "<|endoftext|>a <|endoftext|>", "é𝄞\x00①", "▁a▁▁b", "it's 12 o'clock!!", "x" * 5000, " " * 999 + "y", "the the " * 50_000]


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" \n\tabthe.,▁é"), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_codec_equals_the_library(text):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    ids = codec(PIECES).encode(text)
    assert ids == library.encode(text)
    assert codec(PIECES).decode(ids) == library.decode(ids)


def test_backtracking_equals_merging():
    c, rng = codec(PIECES), random.Random(2)
    for _ in range(3000):
        word = "▁" + "".join(rng.choices("aeinrsthloucd", k=rng.randint(1, 18)))
        assert c._backtrack(word) == c.merge(word)


def test_documents_encode_and_decode(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    docs = documents(spark, [*enumerate(ODD), (0, ODD[0])])
    got = by_id(decode_documents(encode_documents(docs, PIECES), PIECES))
    for i, t in enumerate(ODD):
        ids = library.encode(t or "", add_eos=True)
        assert (got[i].ids, got[i].text) == (ids, library.decode(ids))
    assert encode_documents(docs.limit(0), PIECES).count() == 0


def test_token_counts_equal_the_library(spark):
    tokenizer, rng = Tokenizer.from_file(BYTES), random.Random(3)
    texts = ODD + [prose(rng, 50) for _ in range(200)]
    docs = documents(spark, [*enumerate(texts), (0, texts[0])])
    for table in (None, frequent_lengths(docs, BYTES)):
        got = by_id(count_tokens(docs, BYTES, table))
        for i, t in enumerate(texts):
            n = len(tokenizer.encode(t or "", add_special_tokens=False).ids)
            assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((t or "").encode()), n, n > 512)
    assert frequent_lengths(docs.limit(0), BYTES) == {} and count_tokens(docs.limit(0), BYTES).count() == 0
