import os
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from edgeloom.llm.token_files import TextEncoder, open_sequences, tokenized, write_token_files
from tests.llm.conftest import prose

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WHOLE, OWN = Tokenizer.from_file(PATH), TextEncoder(PATH)


def texts(rng):
    return [None, "", " ", "a", prose(rng, 30_000), "two  spaces, tab\t and\n line\n\n end ", "it's we'll 12 345 'd", "<|endoftext|> in text",
            " lead", "é ü nbsp   line", "汉字 漢字", "a\x1cb \x1c c", "\U0001f600 \U0001f600", prose(rng, 700), prose(rng, 3)]


def test_pieces_give_the_ids_of_the_whole_text(rng):
    whole, own = WHOLE, OWN
    some = [*texts(rng)[1:], "a\n b \nc\u2003 d  e \u00a0f", "  two", "end  ", "x \x85 y \x0b z", " ", "a b\n", "Ġ Ġa aĠ"]
    got = own.encode(pa.array(some))
    for text, ids in zip(some, got):
        assert np.frombuffer(ids, dtype=own.dtype).tolist() == whole.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from(" \n\t\u00a0\u2003ab'1.é"), max_size=20), min_size=1, max_size=5))
def test_any_white_space(some):
    whole, own = WHOLE, OWN
    assert [np.frombuffer(ids, own.dtype).tolist() for ids in own.encode(pa.array(some))] == [e.ids for e in whole.encode_batch(some, add_special_tokens=False)]


def test_a_given_order_is_kept(spark, rng):
    ids = rng.sample(range(100), 60)
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string").coalesce(1)
    assert [r.doc_id for r in sorted(tokenized(docs, PATH, keep_order=True).collect(), key=lambda r: r.start)] == ids


def test_round_trip_of_files(spark, rng):
    rows = [(5 * i % 17, t) for i, t in enumerate(texts(rng))] + [(None, "no id"), (3, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    whole = Tokenizer.from_file(PATH)
    want, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    got = sorted((tuple(r) for r in tokenized(docs, PATH).collect()), key=lambda r: r[1])
    assert got == want


def test_sequences_have_equal_length_and_a_mask(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "a b c"), (2, "d")], "doc_id long, text string").coalesce(1)
    files = write_token_files(docs, PATH, scratch_dir, length=4).collect()
    batches = [open_sequences(f.file).get_batch(0) for f in files]
    assert all(len(s) == 4 for b in batches for s in b.column("ids").to_pylist() + b.column("mask").to_pylist())
    assert sum(m for b in batches for s in b.column("mask").to_pylist() for m in s) == sum(f.n_tokens for f in files) == 6


def test_an_empty_table(spark):
    assert tokenized(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []
