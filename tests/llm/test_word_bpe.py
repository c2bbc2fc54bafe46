import hashlib
import os

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from edgeloom.llm.word_bpe import PairMerger, WordEncoder, document_word_tokens, encode_documents
from tests.llm.conftest import prose

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY, OWN = Tokenizer.from_file(PATH), WordEncoder(PATH)


def texts(rng):
    return [None, "", " ", "a", "Hello, World's  IT'S we'll 1234 x2", "<|endoftext|> in <|startoftext|>text<|endoftext|>", "<|END|>", "tab\tline\n\n end ",
            "a\x1cb \x1c\x00 \x85c d", "É é É İ ı ß ẞ Ŀ ŉ ǅ ̀a", "ΑΣ ΑΣ. Σ ς", "汉字 漢字 \U0001f600\U0001f600!! ½ ² Ⅷ", " x　y", "aaaaaaaaa" * 3000,
            "abcdefghij" * 1500, prose(rng, 30_000), "!" * 700]


def check(texts):
    want = [LIBRARY.encode(text, add_special_tokens=False).ids for text in texts]
    ids = OWN.encode(pa.array(texts, pa.string()))
    assert [np.frombuffer(i, "<u4").tolist() for i in ids.to_pylist()] == want
    assert OWN.decode(ids).to_pylist() == [LIBRARY.decode(i, skip_special_tokens=False) for i in want]


def test_ids_and_decoded_text_equal_the_librarys(rng):
    check(texts(rng)[1:])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs", "Cn"], max_codepoint=0x2FFF), max_size=40), max_size=4))
def test_any_text(texts):
    check(texts)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(0, 3), min_size=1, max_size=40), max_size=5), st.permutations([(a, b) for a in range(4) for b in range(5)]))
def test_merges_go_by_rank_then_from_the_left(words, pairs):
    ranks, merged = {p: i for i, p in enumerate(pairs)}, [(a + b) % 6 for a, b in pairs]
    want = [list(w) for w in words]
    for ids in want:
        while found := [(ranks[p], i) for i, p in enumerate(zip(ids, ids[1:])) if p in ranks]:
            rank, i = min(found)
            ids[i:i + 2] = [merged[rank]]
    symbols, lengths = np.array([i for w in words for i in w], np.int64), np.array([len(w) for w in words], np.int64)
    left, sizes = PairMerger(np.array(pairs), np.array(merged)).merge(symbols, lengths)
    assert (left.tolist(), sizes.tolist()) == ([i for w in want for i in w], [len(w) for w in want])


def test_query_over_odd_rows(spark, rng, scratch_dir):
    rows = [*enumerate(texts(rng)), (None, "no id"), (3, "again"), (3, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS ids", "2 AS decoded")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    want = []
    for doc_id, text in rows:
        ids = LIBRARY.encode(text or "", add_special_tokens=False).ids
        decoded = LIBRARY.decode(ids, skip_special_tokens=False)
        want.append((doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
    assert sorted(map(tuple, document_word_tokens(spark, scratch_dir).collect()), key=repr) == sorted(want, key=repr)
    assert encode_documents(docs.limit(0), PATH).collect() == []
