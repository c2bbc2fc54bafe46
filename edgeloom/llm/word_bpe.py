"""Byte-pair encoding of documents with a vocabulary of words, and the way back to text."""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm.runs import bounded, run_sums, runs
from edgeloom.sources.tables import read_table

_BATCH_BYTES = 1 << 23
# Symbols of words that are merged together.
_CELLS = 1 << 17
# Latin letters, whose case and composition are the same in every version of Unicode, and ASCII.
_LATIN = "^[\t\n\r -~\u00a0-\u024f]*$"


class PairMerger:
    """Byte-pair merges of many words at a time, each by a segment tree over the ranks of its pairs of neighbours.

    The leaves of a tree hold the rank of the pair that starts at each place, so its root names the next merge: the lowest
    rank, and of equals the leftmost. A merge changes three leaves, each in a number of steps that grows with the logarithm
    of the length. The trees of words of about the same length are rows of one array and take each step together.
    """

    def __init__(self, pairs: np.ndarray, merged: np.ndarray):
        """``pairs`` by rank, with the symbol that each of them becomes. Symbols are not negative."""
        self.base = int(max(pairs.max(initial=0), merged.max(initial=0))) + 2
        keys = pairs[:, 0].astype(np.int64) * self.base + pairs[:, 1]
        self.order = np.argsort(keys)
        self.keys, self.merged, self.none = keys[self.order], merged, len(merged)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, keys), self.none - 1)
        return np.where(self.keys[at] == keys, self.order[at], self.none)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What is left of the words whose ``symbols`` follow one another, when no pair has a rank; and how much of each."""
        starts = np.cumsum(lengths) - lengths
        width = np.left_shift(1, np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64))
        left = np.full(len(symbols), -1)
        for size in np.unique(width):
            rows = np.flatnonzero(width == size)
            step = max(1, _CELLS // int(size))
            for begin in range(0, len(rows), step):
                some = rows[begin:begin + step]
                inside = np.arange(size) < lengths[some, None]
                places = (starts[some, None] + np.arange(size))[inside]
                table = np.full((len(some), size + 1), -1)  # the last column is the end of every word
                table[:, :-1][inside] = symbols[places]
                self._merge_rows(table, lengths[some])
                left[places] = table[:, :-1][inside]
        kept = left >= 0
        return left[kept], np.add.reduceat(kept, starts, dtype=np.int64) if len(starts) else lengths

    def _merge_rows(self, table: np.ndarray, lengths: np.ndarray) -> None:
        """Merge the symbols of each row in place; -1 marks a place whose symbol went into the one before."""
        n, width = len(table), table.shape[1] - 1
        after = np.minimum(np.arange(1, width + 2), lengths[:, None])
        after[np.arange(width + 1) >= lengths[:, None] - 1] = width
        before = np.tile(np.arange(-1, width), (n, 1))
        none = self.none * width
        tree = np.full((n, 2 * width), none)
        tree[:, width:] = self._rank(table[:, :-1], table[:, 1:]) * width + np.arange(width)
        size = width
        while size > 1:
            tree[:, size // 2:size] = np.minimum(tree[:, size:2 * size:2], tree[:, size + 1:2 * size:2])
            size //= 2
        while len(rows := np.flatnonzero(tree[:, 1] < none)):
            rank, at = np.divmod(tree[rows, 1], width)
            gone = after[rows, at]
            end = after[rows, gone]
            table[rows, at], table[rows, gone] = self.merged[rank], -1
            after[rows, at], before[rows, end] = end, at
            first = before[rows, at]
            changed = np.stack([gone, at, np.where(first < 0, at, first)])
            place = changed + width
            tree[rows, place] = self._rank(table[rows, changed], table[rows, after[rows, changed]]) * width + changed
            while place[0, 0] > 1:
                place >>= 1
                tree[rows, place] = np.minimum(tree[rows, 2 * place], tree[rows, 2 * place + 1])


class WordEncoder:
    """Encodes and decodes texts with a tokenizer file that merges bytes within words and marks the ends of words.

    The file's own rules normalise a text and cut it into words, which never hold white space. So texts are taken in
    pieces between spaces, and each different piece and word of a batch is encoded once.
    """

    def __init__(self, path: str):
        from tokenizers import Regex, Tokenizer, pre_tokenizers

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, vocabulary = content["model"], content["model"]["vocab"]
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        self.merger = PairMerger(np.array([[vocabulary[a], vocabulary[b]] for a, b in pairs]), np.array([vocabulary[a + b] for a, b in pairs]))
        # Vocabularies write each byte as a printable letter: visible Latin-1 ones stand for themselves, the rest follow from 256 on.
        visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        hidden = iter(range(256, 512))
        letters = [chr(byte if byte in visible else next(hidden)) for byte in range(256)]
        self.inner = np.array([vocabulary[letter] for letter in letters])
        self.last = np.array([vocabulary[letter + model["end_of_word_suffix"]] for letter in letters])
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        tokens = {i: token for token, i in (vocabulary | self.special).items()}
        self.tokens = pa.array([tokens.get(i) for i in range(max(tokens) + 1)])
        pattern = content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.latin_words = regex.compile(f" |{pattern}").findall
        self.normalizer = Tokenizer.from_file(path).normalizer
        self.cutter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)

    def _words(self, latin: list[str], others: list[str]) -> tuple[pa.Array, np.ndarray]:
        """The words of all pieces one after another, and how many each piece has."""
        found = pa.array(self.latin_words(" ".join(latin).lower()), pa.string())
        between = pc.equal(found, " ")
        gaps = np.flatnonzero(between.to_numpy(zero_copy_only=False))
        n_latin = np.diff(np.concatenate([[-1], gaps, [len(found)]])) - 1 if latin else np.zeros(0, np.int64)
        rest = [[piece] if piece in self.special else [word for word, _ in self.cutter.pre_tokenize_str(self.normalizer.normalize_str(piece))]
                for piece in others]
        words = pa.concat_arrays([found.filter(pc.invert(between)), pa.array([word for words in rest for word in words], pa.string())])
        return words, np.concatenate([n_latin, np.array([len(words) for words in rest], np.int64)])

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after another, and how many each word has."""
        data = [b"-" if word in self.special else word.encode() for word in words]
        lengths = np.array([len(d) for d in data], np.int64)
        letters, ends = np.frombuffer(b"".join(data), np.uint8), np.cumsum(lengths) - 1
        symbols = self.inner[letters]
        symbols[ends] = self.last[letters[ends]]
        for token in self.special.keys() & set(words):
            symbols[ends[words.index(token)]] = self.special[token]
        return self.merger.merge(symbols, lengths)

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of whole texts as little-endian unsigned 32-bit integers; special tokens in a text keep their ids."""
        for token in self.special:
            texts = pc.replace_substring(texts, token, f" {token} ")
        lists = pc.split_pattern(texts, " ")
        pieces = lists.flatten().dictionary_encode()
        is_latin = pc.and_(pc.match_substring_regex(pieces.dictionary, _LATIN), pc.invert(pc.is_in(pieces.dictionary, pa.array([*self.special]))))
        latin, others = pieces.dictionary.filter(is_latin), pieces.dictionary.filter(pc.invert(is_latin))
        words, n_words = self._words(latin.to_pylist(), others.to_pylist())
        place = np.argsort(np.argsort(~is_latin.to_numpy(zero_copy_only=False), kind="stable"))  # Latin pieces come first
        words = words.dictionary_encode()
        ids, sizes = runs(*self._word_ids(words.dictionary.to_pylist()), words.indices.to_numpy())
        ids, sizes = runs(ids, run_sums(sizes, n_words), place[pieces.indices.to_numpy()])
        ends = np.cumsum(run_sums(sizes, pc.list_value_length(lists).to_numpy()))
        offsets = np.concatenate([[0], 4 * ends]).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])

    def decode(self, ids: pa.Array) -> pa.Array:
        """The tokens of each text in the letters of the vocabulary, with spaces between them, as the file defines no other way."""
        offsets = np.concatenate([[0], np.cumsum(pc.binary_length(ids).to_numpy() // 4)]).astype(np.int32)
        found = self.tokens.take(pa.array(np.frombuffer(b"".join(ids.to_pylist()), "<u4")))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), found), " ")


@functools.lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One encoder for each worker process."""
    return WordEncoder(path)


def _mapped(rows: DataFrame, column: str, path: str, method: str, out: str, schema: str) -> DataFrame:
    """``rows`` with ``out``, which a method of the encoder makes of ``column``, in batches of about ``_BATCH_BYTES`` or one row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded(batch, column, _BATCH_BYTES):
                values = getattr(_encoder(path), method)(part.column(column))
                yield part.drop_columns([column] if column == "text" else []).append_column(out, values)

    return rows.mapInArrow(run, schema)


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, ids`` of every row of ``docs`` (``doc_id, text``): its ids as little-endian unsigned 32-bit integers.

    Whole texts are encoded; special tokens are added to none. Null, empty and blank texts have no ids. Rows that repeat
    a doc_id or lack one are encoded like any other. Other columns are not kept.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return _mapped(texts, "text", tokenizer_path, "encode", "ids", f"doc_id {kind}, ids binary")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, ids, decoded`` of every row of ``encoded`` (``doc_id, ids``); no ids give an empty text."""
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return _mapped(encoded.select("doc_id", F.coalesce("ids", F.lit(b"")).alias("ids")), "ids", tokenizer_path, "decode", "decoded",
                   f"doc_id {kind}, ids binary, decoded string")


def document_word_tokens(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Number and checksum of every document's ids, and a checksum of the text decoded from them.

    The tokenizer file defaults to ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    done = decode_documents(encode_documents(read_table(spark, data_dir, "documents"), path), path)
    return done.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
