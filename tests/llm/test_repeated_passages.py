import hashlib

from edgeloom.llm import repeated_passages
from tests.llm.conftest import prose


def brute(rows):
    """Every 50-byte string of every document, looked up in a table of the smallest doc_id that has it."""
    texts = [(d, (t or "").encode()) for d, t in rows]
    first = {}
    for d, t in texts:
        for i in range(len(t) - 49):
            first[t[i:i + 50]] = min(d, first.get(t[i:i + 50], d))
    out = []
    for d, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - 49):
            if first[t[i:i + 50]] < d:
                gone[i:i + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((d, len(t), sum(gone), bytes(gone).replace(b"\0", b" ").split().__len__(), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def test_removed_bytes_equal_a_lookup_of_all_strings(spark, rng, monkeypatch):
    passage, odd = prose(rng, 60), "é" * 70 + "\0" * 60
    texts = [None, "", "short", passage, prose(rng, 200) + passage[20:300] + prose(rng, 40), passage, passage[:49], passage[:50], passage[:51],
             odd, "x" + odd, "a" * 400, "b" + "a" * 120, "\0" * 55, prose(rng, 15_000) + passage, passage[100:200] + passage[100:200]]
    near = prose(rng, 300).split()
    for _ in range(25):
        near[rng.randrange(300)] = "edit"
        texts.append(" ".join(near))
    rows = [(i * 7 % 101, t) for i, t in enumerate(texts)]
    # Other texts under ids that are taken: a passage of smaller ids, a text of its own, a copy of the id's own passage.
    rows += [(100, prose(rng, 90)), (100, prose(rng, 20) + passage), (100, prose(rng, 90)), (0, prose(rng, 70)), (21, passage + "!")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    columns = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    want = brute(rows)
    for size in (repeated_passages._RUN, 3_000):
        monkeypatch.setattr(repeated_passages, "_RUN", size)
        assert sorted(map(tuple, repeated_passages.remove_repeated_passages(docs).select(columns).collect())) == want


def test_rows_without_an_id_repeated_rows_and_an_empty_table(spark, rng):
    text = prose(rng, 30)
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in repeated_passages.remove_repeated_passages(docs).collect())
    assert got == [(0, 0), (1, 0), (1, 0), (2, len(text))]
    assert repeated_passages.remove_repeated_passages(docs.limit(0)).collect() == []
