"""Encoding agrees with the public tokenizer library on every text, odd ones included."""

import os
import random

import pytest
from tokenizers import Tokenizer

from cohortspark.llm import bpe

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR holds no vocabulary")


def _texts():
    random.seed(3)
    odd = [None, "", " ", "<|endoftext|>", "a<|endoftext|> b", "  \n\n x   ", "a" * 1000, "\x00\x07", "ﬁ ½ 𝒳 日本語 العربية",
           "''s 'S 're don't", "....!!!!????" * 9, "x" * 70 + " " + "he" * 90]
    return odd + ["".join(random.choice("ab th e\n.'é1") for _ in range(200)) for _ in range(300)]


def test_ids_and_texts_equal_the_library(spark):
    texts = _texts()
    library = Tokenizer.from_file(PATH)
    docs = spark.createDataFrame([(k, t, "kept") for k, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    encoded = bpe.encode(docs, PATH, decoded_into="decoded")
    got = {r.doc_id: r for r in bpe.decode(encoded, PATH, into="again").collect()}
    for k, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert got[k].ids == want, repr(text)
        assert got[k].decoded == got[k].again == library.decode(want, skip_special_tokens=False)


def test_latin_texts_split_like_all_others():
    random.seed(5)
    letters = [chr(k) for k in [*range(0x250), 0x3B1, 0x2003, *range(0x2010, 0x202A)]] + list("  ''\n\tstrevlmd") * 30
    texts = ["".join(random.choices(letters, k=random.randint(0, 12))) for _ in range(20_000)]
    assert sum(not bpe.NOT_LATIN.search(t) for t in texts) > 5_000
    assert [bpe.split_words(t) for t in texts] == [bpe.WORD.findall(t) for t in texts]


def test_broken_ids_and_empty_tables(spark):
    half = bpe.decode(spark.createDataFrame([([0xA9 + 2],), (None,), ([],)], "ids array<int>"), PATH).collect()
    assert half[1].decoded is None and half[2].decoded == ""
    assert bpe.encode(spark.createDataFrame([], "text string"), PATH).count() == 0
