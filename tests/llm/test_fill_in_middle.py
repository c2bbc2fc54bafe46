import hashlib
import re

import pytest

from edgeloom.llm.fill_in_middle import document_infills, fill_in_middle, restored
from tests.llm.conftest import prose

UNIT = re.compile("[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+")


def brute(doc_id, text, p="<P>", s="<S>", m="<M>"):
    """One text at a time, over a plain list of its units."""
    text = text or ""
    found = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(found) + 1) for x in h[:2])
    if not text or any(x in text for x in (p, s, m)) or h[2] % 100 >= 50:
        return doc_id, len(found), "plain", text, None, None
    prefix, middle, suffix = "".join(found[:a]), "".join(found[a:b]), "".join(found[b:])
    form = "spm" if h[3] % 100 < 80 else "psm"
    output = s + suffix + p + prefix + m + middle if form == "spm" else p + prefix + s + suffix + m + middle
    return doc_id, len(found), form, output, len(prefix), len(middle)


def texts(rng):
    return [None, "", " ", "\n\n", "a", " a", "a ", " a\t b  ", "holds <S> itself", "ends in <", "<S P> M>", "S> starts", "nbsp stays \u0085 here",
            "汉字 漢字 \U0001f600", "zero\x00byte \x1c x", prose(rng, 40_000), " ".join("a" * 30), "x" * 100_000]


@pytest.fixture()
def rows(rng):
    made = texts(rng)
    return [(i, made[i % len(made)]) for i in range(12 * len(made))] + [(None, "no id at all"), (3, "again"), (3, "again")]


def test_equals_the_plain_version(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS n", "'x' AS output")
    got = [tuple(r) for r in fill_in_middle(docs).collect()]
    assert sorted(got, key=repr) == sorted((brute(*r) for r in rows), key=repr)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_texts_are_restored(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    markers = ("<|pre|>", "<|suf|>", "<|mid|>")
    for chosen in (("<P>", "<S>", "<M>"), markers):
        done = fill_in_middle(docs, percent=100, markers=chosen)
        back = done.select("doc_id", restored(done.output, done.form, chosen)).collect()
        assert sorted(map(tuple, back), key=repr) == sorted(((i, t or "") for i, t in rows), key=repr)


def test_query_gives_checksums(spark, rows, scratch_dir):
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    want = []
    for doc_id, text in rows:
        _, n, form, output, prefix, middle = brute(doc_id, text)
        want.append((doc_id, n, form, prefix, middle, sha(output), sha(text or "")))
    assert sorted(map(tuple, document_infills(spark, scratch_dir).collect()), key=repr) == sorted(want, key=repr)


def test_an_empty_table_and_overlapping_markers(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle(docs).collect() == []
    for markers in (("<P>", "<P>", "<M>"), ("aba", "x", "y"), ("<P", "P<", "m")):
        with pytest.raises(ValueError):
            fill_in_middle(docs, markers=markers)
