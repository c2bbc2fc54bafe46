"""Token ids of documents in Arrow files of equal-length sequences."""

from __future__ import annotations

import functools
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgeloom.llm.runs import bounded, run_sums, runs
from edgeloom.llm.stages import stored
from edgeloom.session import work_dir
from edgeloom.sources.storage import open_store, qualified
from edgeloom.sources.tables import read_table

# White space of any kind; the class is written out because the matcher knows only that of ASCII.
_SPACE = "[\\s\\p{Z}\\x0b\\x1c-\\x1f\\x85]"
# Pieces that are encoded as one text, and bytes of text that are encoded at a time.
_JOINED = 50
_BYTES = 1 << 22
# Pieces whose ids are kept, at about 200 bytes each.
_KNOWN = 400_000
SEQUENCE = 2048
_BATCH = 64


class TextEncoder:
    """Encodes texts with a byte-level tokenizer file, each different piece once until too many are known.

    Such a tokenizer never merges across a single space between two other characters, as that space begins a word. So the
    ids of a text are those of its pieces between such spaces one after another.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2") if size <= 1 << 16 else np.dtype("<u4")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # The tokens that begin with a space, which the vocabulary writes as this letter.
        self.begins = np.array([(self.tokenizer.id_to_token(i) or "").startswith("\u0120") for i in range(size)])
        self.known: dict[str, bytes] = {}

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The pieces of all texts one after another, each with the space before it, and how many each text has."""
        lists = pc.split_pattern(texts, " ")
        parts = lists.flatten().dictionary_encode()
        code = parts.indices.to_numpy()
        solid = [pc.and_(pc.not_equal(parts.dictionary, ""), pc.invert(pc.match_substring_regex(parts.dictionary, end))).to_numpy(zero_copy_only=False)[code]
                 for end in (f"^{_SPACE}", f"{_SPACE}$")]
        whole = np.zeros(len(texts), bool)
        for token in self.special:  # a text that names a special token stays in one piece
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        lengths = pc.list_value_length(lists).to_numpy()
        starts = solid[0] & np.concatenate([[False], solid[1][:-1]]) & ~np.repeat(whole, lengths)
        first = np.cumsum(lengths) - lengths
        starts[first] = True
        heads = np.flatnonzero(starts)
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(heads, len(code)), pa.int32()), parts.dictionary_decode()), " ")
        lead = np.full(len(heads), " ", object)
        lead[np.searchsorted(heads, first)] = ""
        return pc.binary_join_element_wise(pa.array(lead, pa.string()), joined, ""), run_sums(starts, lengths)

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces that are not known yet.

        A word with the space before it can be joined to others, since each token that begins with a space begins a new word.
        """
        words = [p for p in pieces if p[:1] == " " != p and p.count(" ") == 1 and not p[1].isspace() and not p[-1].isspace()]
        others = [*set(pieces).difference(words)]
        joined = ["".join(words[i:i + _JOINED]) for i in range(0, len(words), _JOINED)]
        found = [np.array(e.ids, self.dtype) for e in self.tokenizer.encode_batch_fast(joined + others, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, self.dtype), *found[:len(joined)]])
        data, starts = ids.tobytes(), (np.flatnonzero(self.begins[ids]) * self.dtype.itemsize).tolist()
        self.known.update((word, data[a:b]) for word, a, b in zip(words, starts, [*starts[1:], len(data)]))
        self.known.update((piece, ids.tobytes()) for piece, ids in zip(others, found[len(joined):]))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of whole texts as little-endian integers of ``dtype``."""
        pieces, n_pieces = self._pieces(texts)
        pieces = pieces.dictionary_encode()
        different = pieces.dictionary.to_pylist()
        if len(self.known) > _KNOWN:
            self.known = {}
        self._learn([piece for piece in different if piece not in self.known])
        found = [self.known[piece] for piece in different]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // self.dtype.itemsize
        ids, sizes = runs(np.frombuffer(b"".join(found), self.dtype), sizes, pieces.indices.to_numpy())
        data, ends = ids.tobytes(), (np.cumsum(run_sums(sizes, n_pieces)) * self.dtype.itemsize).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]


@functools.lru_cache(maxsize=1)
def _encoder(path: str) -> TextEncoder:
    """One encoder for each worker process."""
    return TextEncoder(path)


def _schema(dtype: np.dtype, length: int) -> pa.Schema:
    starts = pa.struct([("doc_id", pa.int64()), ("at", pa.int32()), ("n_tokens", pa.int64())])
    return pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length)),
                      ("documents", pa.list_(starts))])


class SequenceWriter:
    """Packs documents one after another into sequences of ``length`` ids and writes them in batches.

    Each row has the ids, a mask that is false for the padding of the last sequence, and the documents
    that start in it. Ids and masks have a fixed width, so a reader maps the file into memory and takes
    any sequence without copying or decoding.
    """

    def __init__(self, sink, dtype: np.dtype, length: int):
        self.schema, self.dtype, self.length = _schema(dtype, length), dtype, length
        self.out = pa.ipc.new_file(sink, self.schema)
        self.waiting, self.n_waiting, self.starts = [], 0, []

    def add(self, doc_id: int | None, ids: bytes) -> int:
        n = len(ids) // self.dtype.itemsize
        self.starts.append((self.n_waiting, doc_id, n))
        self.waiting.append(ids)
        self.n_waiting += n
        if self.n_waiting >= self.length * _BATCH:
            self._flush(self.n_waiting // self.length * self.length)
        return n

    def _flush(self, n: int) -> None:
        """Write the first ``n`` waiting ids, padded to whole sequences."""
        ids = np.frombuffer(b"".join(self.waiting), dtype=self.dtype)
        rows = -(-n // self.length)
        for begin in range(0, rows, _BATCH):
            size = min(_BATCH, rows - begin)
            at = begin * self.length
            part = ids[at:min(at + size * self.length, n)]
            flat = np.zeros(size * self.length, dtype=self.dtype)
            flat[:len(part)] = part
            documents: list[list[dict]] = [[] for _ in range(size)]
            while self.starts and self.starts[0][0] < at + size * self.length:
                position, doc_id, n_tokens = self.starts.pop(0)
                documents[(position - at) // self.length].append(
                    {"doc_id": doc_id, "at": (position - at) % self.length, "n_tokens": n_tokens})
            self.out.write_batch(pa.record_batch([
                pa.FixedSizeListArray.from_arrays(pa.array(flat), self.length),
                pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(flat)) < len(part)), self.length),
                pa.array(documents, type=self.schema.field("documents").type)], schema=self.schema))
        self.waiting = [ids[n:].tobytes()]
        self.n_waiting = max(0, len(ids) - n)
        self.starts = [(p - n, d, k) for p, d, k in self.starts]

    def close(self) -> None:
        if self.n_waiting:
            self._flush(self.n_waiting)
        self.out.close()


def open_sequences(uri: str) -> pa.ipc.RecordBatchFileReader:
    """A token file for random access: mapped into memory if it is local."""
    store, path = open_store(uri)
    local = store.type_name == "local"
    return pa.ipc.open_file(pa.memory_map(path) if local else store.open_input_file(path))


def read_documents(uri: str) -> Iterator[tuple[int | None, bool, np.ndarray]]:
    """``doc_id, begins, ids`` in order; a document that spans batches comes in several pieces, of which one begins it."""
    reader = open_sequences(uri)
    current, left = None, 0
    for b in range(reader.num_record_batches):
        batch = reader.get_batch(b)
        ids = batch.column("ids").flatten().to_numpy(zero_copy_only=True)
        length = batch.schema.field("ids").type.list_size
        starts = [(row * length + d["at"], d) for row, found in enumerate(batch.column("documents").to_pylist()) for d in found]
        if left:
            piece = ids[:left]
            left -= len(piece)
            yield current, False, piece
        for position, d in starts:
            piece = ids[position:position + d["n_tokens"]]
            current, left = d["doc_id"], d["n_tokens"] - len(piece)
            yield current, True, piece


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 2, length: int = SEQUENCE,
                      keep_order: bool = False) -> DataFrame:
    """Write every document of ``docs`` (``doc_id, text``) and return ``part, file, n_tokens``, one row for each file.

    Files are in ascending order of doc_id by ``part``, and so are the documents in them; with ``keep_order`` they stay in
    the order of ``docs``, such as that of a random mix. Each document ends with ``end_id``. Null and empty texts have that id alone; null ids come first; rows that repeat an id are all
    written. A task that is run again writes a new file, and only the file of the attempt that counted is listed.
    """
    target = qualified(docs.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encoder, writer, total = TaskContext.get().partitionId(), None, None, 0
        for batch in batches:
            if writer is None:
                encoder = _encoder(tokenizer_path)
                store, path = open_store(target)
                store.create_dir(path, recursive=True)
                name = f"part-{part:05d}-{uuid.uuid4().hex}.arrow"
                sink = store.open_output_stream(f"{path}/{name}")
                writer = SequenceWriter(sink, encoder.dtype, length)
                end = np.array([end_id], dtype=encoder.dtype).tobytes()
            for part_of in bounded(batch, "text", _BYTES):
                for doc_id, ids in zip(part_of.column("doc_id").to_pylist(), encoder.encode(part_of.column("text"))):
                    total += writer.add(doc_id, ids + end)
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [f"{target}/{name}"], "n_tokens": [total]})

    ordered = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    if not keep_order:
        ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(write, "part long, file string, n_tokens long"), "token_files")


def token_index(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, read from the token files themselves."""
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, start in zip(batch["file"], batch["start"]):
                rows: list[list] = []
                for doc_id, begins, ids in read_documents(file):
                    data = ids.astype("<u4").tobytes()
                    if begins:
                        rows.append([doc_id, start, len(ids), zlib.crc32(data)])
                    else:
                        rows[-1][2:] = [rows[-1][2] + len(ids), zlib.crc32(data, rows[-1][3])]
                    start += len(ids)
                columns = list(zip(*rows)) or [[]] * 4
                yield pd.DataFrame({"doc_id": pd.array(columns[0], dtype="Int64"), "start": columns[1],
                                    "n_tokens": columns[2], "ids_crc32": columns[3]})

    partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(partitions, "part").mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized(docs: DataFrame, tokenizer_path: str | None = None, keep_order: bool = False) -> DataFrame:
    """Write the token files of ``docs`` to the shared folder and index them. The tokenizer file defaults to one in ``TOKENIZER_DIR``."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_index(write_token_files(docs, path, work_dir(docs.sparkSession, "tokens"), keep_order=keep_order))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the files."""
    return tokenized(read_table(spark, data_dir, "documents"))
