"""Licence texts and notices, against a plain version that compares every window."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from clicklab.llm import licenses
from clicklab.llm.license_texts import ISC, MIT, TEXTS


def _bigrams(text: str | None) -> list[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[k : k + 2]) for k in range(max(len(words) - 1, 1))] if words else []


def _plain(rows: list[tuple], templates: list[tuple]) -> dict:
    found = defaultdict(list)
    for doc_id, text in set(rows):
        own, rivals = _bigrams(text), []
        for name, template in templates:
            length, want = len(_bigrams(template)), set(_bigrams(template))
            for start in (k for k, pair in enumerate(own) if pair in want):
                hits = [k for k in range(start, min(start + length, len(own))) if own[k] in want]
                common = len({own[k] for k in hits})
                dice = 2 * common / (len(want) + common + hits[-1] - start + 1 - len(hits))
                if dice >= 0.8:
                    rivals.append((-dice, -len(want), name, start, hits[-1]))
        kept = []
        for r in sorted(rivals):
            if all(r[4] < k[3] or k[4] < r[3] for k in kept):
                kept.append(r)
        for r in kept:
            found[doc_id, r[2]].append(-r[0])
    return {k: (len(v), pytest.approx(max(v))) for k, v in found.items()}


# Made-up documents around real licence texts.
DOCS = [
    (1, f"Copyright (c) 2024 Acme\n\n{MIT}\n\nint main() {{}}"),
    (2, "# This Source Code\n# Form is subject to the terms\n# of the Mozilla Public\n# License, v. 2.0."),
    (3, "Copyright (c) 2024 Acme. Released under the MIT License. All else is ours."),
    (4, "Released under the MIT License.\n" * 3 + "licensed under the apache license version 2.0"),
    (5, MIT.replace("authors", "people").replace("Software", "Program")),
    (6, "The license of the driver is in the glove box, and the software is not."),
    (7, ISC[: len(ISC) // 2]),
    (8, None), (8, ""), (8, "MIT"), (9, " \n "),
    (4, "Released under the MIT License."), (4, "Released under the MIT License."),
    (None, "Licensed under CC BY-SA 4.0."),
    (10, "word " * 30000 + "This work is licensed under the GNU General Public License, version 2." + " of the" * 3000),
]


def test_notices_are_those_of_a_plain_search(spark):
    docs = spark.createDataFrame([(*r, "x", 0) for r in DOCS], "doc_id long, text string, license string, n int")
    got = {(r.doc_id, r.license): (r.n_notices, r.dice) for r in licenses.scan_licenses(docs, licenses.notices(spark)).collect()}
    assert got == _plain(DOCS, TEXTS)
    assert got[1, "MIT"] == (1, 1.0) and got[3, "MIT"] == (1, 1.0) and got[2, "MPL-2.0"][0] == 1 and got[4, "MIT"][0] == 4


def test_every_template_is_found_as_itself(spark):
    texts = [(k, text) for k, (_, text) in enumerate(TEXTS)]
    found = licenses.scan_licenses(spark.createDataFrame(texts, "doc_id int, text string"), licenses.notices(spark)).where("dice = 1").collect()
    assert {(r.doc_id, r.license) for r in found} >= {(k, name) for k, (name, _) in enumerate(TEXTS)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id int, text string")
    assert licenses.scan_licenses(none, licenses.notices(spark)).count() == 0
    assert licenses.scan_licenses(spark.createDataFrame([(1, MIT)], none.schema), licenses.notices(spark).limit(0)).count() == 0
