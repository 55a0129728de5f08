"""Token files give back exactly what was written."""

import os

import numpy as np
import pytest
from pyarrow import fs
from tokenizers import Tokenizer

from cohortspark.llm import token_files

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.parametrize("percent", [0, 50, 98, 100])
def test_blocks_round_trip(percent):
    state = np.random.default_rng(6)
    cases = [[0], [2**32 - 1], [5] * 4096, [0, 2**32 - 1], state.integers(0, 50_000, 4096), state.zipf(1.3, 4095) % 2**32, range(100, 400)]
    for ids in cases:
        ids = np.array(ids, np.uint32)
        assert (token_files.unpack_block(token_files.pack_block(ids, percent)) == ids).all()


def test_few_large_ids_do_not_widen_a_block():
    ids = np.arange(4096, dtype=np.uint32) % 100
    plain = len(token_files.pack_block(ids))
    ids[:20] = 2**31
    assert len(token_files.pack_block(ids)) < plain + 20 * 6 + 1


@pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR holds no vocabulary")
def test_documents_come_back_in_order(spark, monkeypatch):
    texts = ["one two three", None, "", "a<|endoftext|>b", "naïve 日本語 " * 3000, "  x\n\n", "one two three"] * 12
    rows = [(1000 - 7 * k if k else None, t, "path") for k, t in enumerate(texts)] + [(3, "repeated id", "p"), (3, "repeated id", "p")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, path string").repartition(5)
    monkeypatch.setattr(token_files, "FILE_IDS", 20_000)  # several files a task
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    files = token_files.write_token_files(docs, PATH)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert files.count() > 8
    got = sorted(map(tuple, token_files.read_token_files(files).collect()), key=lambda r: r[1])
    assert [r[0] for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    library, start, by_id = Tokenizer.from_file(PATH), 0, {r[0]: r[1] for r in rows}
    for doc_id, at, n, ids in got:
        assert (at, np.frombuffer(ids, "<u4").tolist()) == (start, [*library.encode(by_id[doc_id] or "", add_special_tokens=False).ids, 0])
        start += n
    assert token_files.read_token_files(token_files.write_token_files(docs.limit(0), PATH)).count() == 0


def test_other_files_are_refused(tmp_path):
    (tmp_path / "x").write_bytes(b"0" * 100)
    with pytest.raises(ValueError):
        next(token_files.read_documents(fs.LocalFileSystem(), str(tmp_path / "x")))
