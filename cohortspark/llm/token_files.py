"""Token ids in compact binary files, by patched frames of reference.

Ids are stored in blocks. A block subtracts its least id and packs the rest in
as many bits as a chosen share of them needs; the few larger ones go to a list
of exceptions. A file holds, in this order:

* the blocks, each with ``BLOCK`` ids but the last;
* the place where every block starts, as 64-bit integers, so that any document
  can be read alone;
* the documents, as an Arrow stream of ``id`` and ``n_tokens``;
* a footer: where the two parts above start, and ``MAGIC``.

All integers are little-endian. Tasks write to names of their own, and a table
of the files that finished tasks report is the list to read, so what a lost
task left behind is never read.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.bpe import Vocabulary, byte_names, encode_texts, share_vocabulary
from cohortspark.llm.text_bytes import text_slices
from cohortspark.session import new_location
from cohortspark.sources.sinks import write_and_read

MAGIC = b"PFOR-01\n"
HEADER, FOOTER = "<IHHB", "<QQ8s"
BLOCK = 4096
FILE_IDS = 1 << 24
FILE_DOCUMENTS = 1 << 20
READ_IDS = 1 << 20
FILES_SCHEMA = "part int, number int, path string, n_documents long, n_tokens long"


class LibraryVocabulary(Vocabulary):
    """Words encoded by the public tokenizer library, each distinct one once.

    The library splits a text into these same words and hands them one by one to
    its model, which takes bytes as printable characters. So its ids of a text are
    those that the model gives for the words in a row.
    """

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(content)
        self.model, self.names = tokenizer.model, {b: c for c, b in byte_names().items()}
        self.special = {token.content: i for i, token in tokenizer.get_added_tokens_decoder().items()}
        self.split = self.splitter(self.special)
        self.forget()

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        return [[token.id for token in self.model.tokenize(w.decode("latin-1").translate(self.names))] for w in words]


def pack_block(ids: np.ndarray, percent: float = 98) -> bytes:
    """Least id, size, number of exceptions and width; then the exceptions and the packed rest."""
    least = int(ids.min())
    rest = ids.astype(np.uint32) - np.uint32(least)
    width = int(np.partition(rest, k := int((len(rest) - 1) * percent / 100))[k]).bit_length()
    large = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.zeros(0, np.int64)
    values = rest[large]
    rest[large] = 0
    bits = np.unpackbits(rest.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    return b"".join([struct.pack(HEADER, least, len(ids), len(large), width), large.astype("<u2").tobytes(), values.astype("<u4").tobytes(),
                     np.packbits(bits, bitorder="little").tobytes()])


def unpack_block(data: bytes) -> np.ndarray:
    least, size, exceptions, width = struct.unpack_from(HEADER, data)
    at = struct.calcsize(HEADER)
    large = np.frombuffer(data, "<u2", exceptions, at)
    values = np.frombuffer(data, "<u4", exceptions, at + 2 * exceptions)
    bits = np.zeros((size, 32), np.uint8)
    packed = np.frombuffer(data, np.uint8, -1, at + 6 * exceptions)
    bits[:, :width] = np.unpackbits(packed, count=size * width, bitorder="little").reshape(size, width)
    out = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    out[large] = values
    return out + np.uint32(least)


class _OpenFile:
    """One file being written; ids are held only until their block is full."""

    def __init__(self, store: fs.FileSystem, path: str, percent: float):
        self.out, self.percent = store.open_output_stream(path), percent
        self.held, self.n_held, self.starts, self.documents = [], 0, [0], []
        self.n_tokens = self.n_documents = 0

    def add(self, ids: np.ndarray, documents: pa.RecordBatch) -> None:
        self.held.append(ids)
        self.n_held += len(ids)
        self.n_tokens += len(ids)
        self.n_documents += len(documents)
        self.documents.append(documents)
        if self.n_held >= BLOCK:
            self._write(self.n_held - self.n_held % BLOCK)

    def _write(self, size: int) -> None:
        ids = np.concatenate(self.held)
        for at in range(0, size, BLOCK):
            data = pack_block(ids[at:min(at + BLOCK, size)], self.percent)
            self.out.write(data)
            self.starts.append(self.starts[-1] + len(data))
        self.held, self.n_held = [ids[size:].copy()], len(ids) - size

    def close(self) -> None:
        if self.n_held:
            self._write(self.n_held)
        self.out.write(np.array(self.starts, "<u8").tobytes())
        listed = pa.BufferOutputStream()
        with pa.ipc.new_stream(listed, self.documents[0].schema) as stream:
            for batch in self.documents:
                stream.write_batch(batch)
        self.out.write(listed.getvalue())
        self.out.write(struct.pack(FOOTER, self.starts[-1], self.starts[-1] + 8 * len(self.starts), MAGIC))
        self.out.close()


def write_token_files(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0,
                      percent: float = 98, root: str | None = None) -> DataFrame:
    """Encode every whole text and write the ids in ascending order of the document id.

    The public tokenizer library encodes, without special tokens around a text;
    ``end_id`` follows each document. Null and empty texts are that id alone.
    Documents without an id come first; equal ids are ordered by a hash of the
    text. Returns the written files in order, one row each: ``part, number, path,
    n_documents, n_tokens`` and ``start``, the ids in all files before. ``root``
    defaults to a new folder under the shared working folder.
    """
    spark = docs.sparkSession
    root, shared = root or new_location(spark, "token_files"), share_vocabulary(spark, vocabulary_path)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    source = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = source.repartitionByRange(parts, "id").sortWithinPartitions("id", F.xxhash64("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "words" not in shared.value:  # a worker keeps them for later tasks
            shared.value["words"] = LibraryVocabulary(shared.value.pop("content"))
        words, task, written = shared.value["words"], TaskContext.get(), 0
        store, folder = fs.FileSystem.from_uri(root)
        store.create_dir(folder, recursive=True)
        file = None

        def finished() -> pa.RecordBatch:
            file.close()
            row = [task.partitionId(), written, path, file.n_documents, file.n_tokens]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, (pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()))],
                ["part", "number", "path", "n_documents", "n_tokens"])

        for whole in batches:
            for batch in text_slices(whole, "text"):
                tokens, ends = encode_texts(words, batch.column("text").to_pylist())
                ids = np.insert(tokens, ends[1:], end_id).astype(np.uint32)
                sizes = np.diff(ends) + 1
                if file is None:
                    path = f"{root.rstrip('/')}/{task.partitionId():06d}-{written:05d}-{task.taskAttemptId()}.pfor"
                    file = _OpenFile(store, f"{folder.rstrip('/')}/{path.rsplit('/', 1)[1]}", percent)
                file.add(ids, pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes)], ["id", "n_tokens"]))
                if file.n_tokens >= FILE_IDS or file.n_documents >= FILE_DOCUMENTS:
                    yield finished()
                    file, written = None, written + 1
        if file is not None:
            yield finished()

    files = write_and_read(ordered.mapInArrow(run, FILES_SCHEMA), "token_file_list")
    # One row per file, so a single ordered pass over the list is small.
    before = F.sum("n_tokens").over(Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1))
    return files.withColumn("start", F.coalesce(before, F.lit(0)))


def read_documents(store: fs.FileSystem, path: str) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """A file's documents group by group: their ids, where each starts and ends, and their tokens."""
    with store.open_input_file(path) as file:
        footer = struct.calcsize(FOOTER)
        end = file.size() - footer
        index_at, documents_at, magic = struct.unpack(FOOTER, file.read_at(footer, end))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        starts = np.frombuffer(file.read_at(documents_at - index_at, index_at), "<u8").astype(np.int64)
        with pa.ipc.open_stream(file.read_at(end - documents_at, documents_at)) as stream:
            documents = stream.read_all().combine_chunks()
        ends = np.concatenate([[0], np.cumsum(documents["n_tokens"].to_numpy())])
        group = ends[:-1] // READ_IDS
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
        for low, high in zip(cuts, cuts[1:]):
            first, last = ends[low] // BLOCK, -(-ends[high] // BLOCK)
            data, base = file.read_at(int(starts[last] - starts[first]), int(starts[first])), starts[first]
            ids = np.concatenate([unpack_block(data[starts[k] - base:starts[k + 1] - base]) for k in range(first, last)])
            skip = first * BLOCK
            yield documents["id"].slice(low, high - low).combine_chunks(), ends[low:high + 1], ids[ends[low] - skip:ends[high] - skip]


def read_token_files(files: DataFrame, id_type: str = "long") -> DataFrame:
    """Every document of the listed files: ``id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it. ``ids`` holds them as
    little-endian unsigned 32-bit integers. Files are spread over all tasks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                for ids, ends, tokens in read_documents(*fs.FileSystem.from_uri(path)):
                    places = pa.py_buffer(((ends - ends[0]) * 4).astype(np.int32))
                    data = pa.Array.from_buffers(pa.binary(), len(ids), [None, places, pa.py_buffer(tokens.astype("<u4"))])
                    yield pa.RecordBatch.from_arrays(
                        [ids, pa.array(start + ends[:-1]), pa.array(np.diff(ends)), data], ["id", "start", "n_tokens", "ids"])

    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (files.select("path", "start").repartition(parts, "path")
            .mapInArrow(run, f"id {id_type}, start long, n_tokens long, ids binary"))
