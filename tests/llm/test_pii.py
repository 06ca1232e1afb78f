"""Personal data against the same rules in plain Python. All personal data is made up for the tests."""

from __future__ import annotations

import hashlib
import re

import pytest

from meterline.llm import pii
from meterline.llm.frames import table

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        double = lambda d: 2 * d - 9 * (d > 4)
        return 16 <= len(digits) <= 19 and sum(double(d) if k % 2 else d for k, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plain(text):
    return [f"{kind}:{m.start()}:{m.end()}" for kind, rule in RULES.items() for m in re.finditer(rule, text or "") if passes(kind, m[0])]


TEXTS = [
    "Write to a.b@c.de_f@g.hi or x@y, x@y.z. now", "😀 é 10.0.0.1 1.2.3.4.5 256.1.1.1 1.2.3 001.2.3.255", "card 4111 1111 1111 1111, 4111-1111-1111-1112 and 4111111111111111",
    "+1 (098) 555-0174 as +12 3, +1 234 567 8901 2345 66", None, "", "a" * 20000 + "@" + "b" * 2000, "1 " * 9000, "1." * 9000, "x@" * 3000 + "a.b", "+1" + " " * 5000 + "2345678", "me@here.org",
    "me@here.org me@here.org.", "(+1.2.3.4.5.6.7.8) @a.b %@a-.b-",
]


def test_places_against_plain_rules(spark, documents):
    found = {r.doc_id: [f"{s.kind}:{s.start}:{s.stop}" for s in r.found] for r in pii.find_personal_data(documents(TEXTS)).collect()}
    assert found == {i: plain(text) for i, text in enumerate(TEXTS, 1)}


#: "Zorblatt" appears only near one address, "letter" and "about" near many.
DISCLOSING = [f"{k} letter from Zorblatt about {'x' * k} z@corp.example about item {k}" for k in range(5)] + [f"another letter about thing {k} to p{k}@mail.example today" for k in range(40)] + ["plain letter about things"] * 40


def test_terms_that_disclose_a_value(spark, documents):
    rows = pii.find_personal_data(documents(DISCLOSING)).orderBy("doc_id").collect()
    marked = {DISCLOSING[r.doc_id - 1][s.start:s.stop] for r in rows for s in r.terms}
    assert "Zorblatt" in marked
    assert not marked & {"letter", "about", "another", "thing"}
    assert all(not r.terms for r in rows[5:])


def test_terms_far_from_the_value_and_without_it(spark, documents):
    letters = [f"Quexford writes. {'word ' * 30}{k} to q@corp.example" for k in range(5)] + ["Ask quexford, or QUEXFORD."] + ["plain word"] * 200 + ["back to work"] * 40
    texts = {r.doc_id: r.text for r in pii.sanitise(documents(letters)).collect()}
    assert texts[1].startswith("[TERM] ") and texts[1].endswith("word 0 to [EMAIL]")
    assert texts[6] == "Ask [TERM], or [TERM]."
    assert texts[7] == "plain word"


def test_short_names_and_columns_of_any_name(spark, documents):
    letters = [f"Kim of number {k} is at kim@corp.example" for k in range(5)] + ["Ask Kim."] + ["plain words of an is at number"] * 200
    docs = documents(letters).withColumns({name: pii.F.lit("own") for name in ("masks", "terms", "row_key", "column_1")})
    clean = pii.sanitise(docs)
    assert clean.columns == docs.columns
    assert {r.text for r in clean.where("doc_id IN (1, 6)").collect()} == {"[TERM] of number 0 is at [EMAIL]", "Ask [TERM]."}
    assert clean.where("masks = 'own' AND terms = 'own' AND row_key = 'own' AND column_1 = 'own'").count() == len(letters)


def test_copies_of_one_text_disclose_nothing(spark, documents):
    rows = pii.find_personal_data(documents(["from Zorblatt at z@corp.example today"] * 9 + ["plain text"] * 200)).collect()
    assert all(not r.terms for r in rows)


def test_sanitised_text(spark, documents):
    docs = documents([*DISCLOSING[:5], "call +1 (098) 555-0174 or a@b.cd!", None, "", *["nothing here"] * 200]).withColumn("found", pii.F.lit("own"))
    clean = pii.sanitise(docs)
    assert clean.columns == docs.columns
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts[6] == "call [PHONE] or [EMAIL]!"
    assert (texts[7], texts[8], texts[9]) == (None, "", "nothing here")
    assert "Zorblatt" not in texts[2] and "[TERM]" in texts[2] and "[EMAIL]" in texts[2]


def test_empty_table(spark, documents):
    assert pii.find_personal_data(documents([])).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_whole_table(spark, data_dir, name):
    folder = str(data_dir / name)
    found = {r.doc_id: r for r in pii.document_personal_data(spark, folder).collect()}
    for row in table(spark, folder, "documents").collect():
        expected = plain(row.text)
        assert found[row.doc_id].base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert found[row.doc_id].spans.startswith(",".join(expected))
