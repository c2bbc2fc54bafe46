import re

from edgeloom.llm.licences import evaluate_expression, parse_expression, scan_licences
from tests.llm.conftest import prose

PHRASES = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}


def brute(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for i in range(len(words)) for p, label in PHRASES.items() if tuple(words[i:i + len(p)]) == p]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_notices_equal_a_search_word_by_word(spark, rng):
    texts = [None, "", "MIT License", "mit license mit license-apache\nlicense", "permit license", "the GNU General Public License, version 2",
             "mit licensed", "MİT license é MIT  license", "_mit_license_", prose(rng, 30_000) + " Apache License " + prose(rng, 500)]
    docs = spark.createDataFrame([*enumerate(texts), (None, "MIT license"), (2, "MIT License")], "doc_id long, text string")
    found = scan_licences(docs).collect()
    assert sorted(map(str, ((r.doc_id, *r[1:6]) for r in found))) == sorted(
        map(str, [*((i, *brute(t)) for i, t in enumerate(texts)), (None, *brute("MIT license")), (2, *brute("MIT License"))]))
    assert scan_licences(docs.limit(0)).collect() == []


def test_tags_are_parsed_and_evaluated(spark):
    cases = {
        "# SPDX-License-Identifier: MIT": ("mit", 1.0),
        "/* SPDX-License-Identifier: GPL-2.0-only OR (BSD-3-Clause AND MPL-2.0) */": ("bsd,gpl,mpl", 0.6),
        "SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0": ("gpl", 0.65),
        "SPDX-License-Identifier: MIT AND": ("", 0.0),
        "SPDX-License-Identifier: MIT Copyright 2020 the authors": ("mit", 1.0),
        "It has SPDX-License-Identifier: MIT. Or ask us.": ("mit", 1.0),
        "SPDX-License-Identifier: (MIT OR GPL-2.0) (see below) SPDX-License-Identifier: MPL-2.0, as ever": ("gpl,mit,mpl", 0.6),
        "Licensed under CC BY-NC 4.0.": ("cc-by-nc", 0.1),
        "MIT License. SPDX-License-Identifier: AGPL-3.0": ("agpl,mit", 0.2),
        "no notice": ("", 0.0),
    }
    docs = spark.createDataFrame([*enumerate(cases)], "doc_id long, text string")
    assert {r.doc_id: (r.labels, r.score) for r in scan_licences(docs).collect()} == dict(enumerate(cases.values()))


def test_precedence():
    assert parse_expression("a or b and c with d") == ["a", "b", "c", "d", "with", "and", "or"]
    assert parse_expression("(a or b) and c") == ["a", "b", "or", "c", "and"]
    for broken in ("", "a b", "(a", "a)", "or a", "a and or b", "()"):
        assert parse_expression(broken) is None
    assert evaluate_expression(["mit", "agpl", "and"]) == ({"mit", "agpl"}, 0.2)
