"""All identifiers in these texts are made up for the tests."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crumbline.llm import identifiers

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d))))
                    for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


@settings(max_examples=400, deadline=None)
@given(st.text("ab@.-+_ (0123456789é", max_size=60))
def test_open_spans_equal_the_patterns(text):
    expected = {kind: [m.span() for m in re.finditer(pattern, text) if holds(kind, m[0])]
                for kind, pattern in PATTERNS.items()}
    assert identifiers.identifiers(text) == expected


@pytest.mark.parametrize(("kind", "hidden"), [
    ("email", "jane.doe (at) example (dot) org"),
    ("email", "jane at example dot org"),
    ("email", "jаne@exаmple.org"),
    ("email", "jane@example dot org"),
    ("email", "jane@example[.]org"),
    ("ip", "one nine two dot zero dot two dot seven"),
    ("card", "４１１１ 1111 1111 1111"),
    ("phone", "plus four nine three zero one two three four five six"),
])
def test_disguised_spans_cover_the_source(kind, hidden):
    text = f"Écrire à {hidden}, merci."
    spans = [s for s in identifiers.find_spans(text) if s["kind"] == kind and s["disguised"]]
    assert [text[s["start"]:s["end"]] for s in spans] == [hidden]


@pytest.mark.parametrize(("whole", "part"), [
    ("jаne.doe@example.org", "ne.doe@example.org"),
    ("jane@mail.exаmple.org", "jane@mail.ex"),
    ("jane@mail.example dot org", "jane@mail.example"),
])
def test_wider_disguised_span_joins_the_open_one(whole, part):
    text = f"Write to {whole}, or to joe@example.org."
    found = {(text[s["start"]:s["end"]], s["disguised"]) for s in identifiers.find_spans(text)}
    assert found == {(whole, True), (part, False), ("joe@example.org", False)}


def test_plain_prose_has_none():
    text = "We met at noon at the old house. One or two of us, three at most, saw number 7 at home."
    assert identifiers.find_spans(text) == []


def test_odd_rows(odd_docs):
    found = identifiers.find_identifiers(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert identifiers.find_identifiers(odd_docs.limit(0)).count() == 0
    assert identifiers.find_spans("9" * 200_000 + "a" * 200_000 + "+1" + " " * 200_000) == []
