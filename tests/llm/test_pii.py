"""Tests for PII detection. All addresses and numbers are fictitious or reserved for examples."""

import re
from pydoc_data.topics import topics
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallymill.llm.disguises import normalise
from tallymill.llm.pii import find_personal_data, find_spans, redact_personal_data
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, generate_prose, make_texts_df
from tests.support.compare import assert_same_rows


def find_reference_spans(text):
    def extract_digits(candidate):
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def passes_luhn(candidate):
        values = (
            digit * (1 + position % 2)
            for position, digit in enumerate(extract_digits(candidate)[::-1])
        )
        return sum(value - 9 * (value > 9) for value in values) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda s: 14 <= len(extract_digits(s)) <= 19 and passes_luhn(s),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda s: 10 <= len(extract_digits(s)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


PII_FRAGMENTS = [
    *"a@@..+-_ (é😀",
    "0",
    "1.",
    "255",
    "256",
    "0000",
    "4111",
    "1111",
    "b.c",
    "x@y.z",
]
OBFUSCATIONS = [
    " [at] ",
    " dot ",
    "one ",
    "ſix",
    "FİVE",
    "７",
    "\u200b",
    "а",
    "ﬁ",
    "plus ",
]
OBFUSCATIONS += ["&#64;", "&#1;", "%40", "O", "l", "double ", "-dot-"]


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(PII_FRAGMENTS + OBFUSCATIONS), max_size=30).map("".join)
)
def test_plain_spans_match_reference_patterns(text):
    spans = find_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == find_reference_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    "kind, disguised",
    [
        ("email", "jo.doe [at] example [dot] com"),
        ("email", "jo(AT)mail.example.org"),
        ("email", "jo dot doe at mail dot example dot com"),
        ("email", "jo.doe at example.com"),
        ("email", "jo AT mail.example.com"),
        ("email", "jo @ example . com"),
        ("email", "jо＠ехаmрlе。com"),
        ("email", "o\u200bﬃce@exam\u00adple.com"),
        ("email", "jo  at  example  dot  se"),
        ("email", "jo-at-example-dot-com"),
        ("email", "jo {{at}} example {{dot}} com"),
        ("email", "jo(a)example.com"),
        ("email", "jo%40example.com"),
        ("email", "jo%40example.it"),
        ("email", "jo(a)example.be"),
        ("email", "john.doe at example.in"),
        ("email", "jo at example point com"),
        ("email", "jo at beispiel punkt de"),
        ("email", "jo at example dot it"),
        ("email", "jo at example . no"),
        ("email", "jo arobase exemple point be"),
        ("email", "jo at my dot example dot photography"),
        ("email", "jo-at-example-dot-app"),
        ("email", "jo(a)example[.]ai"),
        ("email", "jo%40example (dot) me"),
        ("email", "jo at a dot b dot c dot d dot e dot example dot in"),
        ("email", "jo%40a.b.c.d.e.f.example.com"),
        ("email", "&#106;o&#x40;example&period;co&#109;"),
        ("card", "4lll 1111 1I11 111l"),
        ("phone", "+1 2O2 555 O147"),
        ("phone", "+1 two oh two triple five oh one double-four"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot 17"),
        ("ip", "192.0.2.seven"),
        ("card", "４１１１\u00a0١١١١–𝟏𝟏𝟏𝟏 1111"),
        ("card", "Four one one one 1111 1111 one-one-one-one"),
        ("phone", "plus one (two zero two) five five five 0 one 47"),
        ("phone", "two zero two, five five five, zero one four seven"),
        ("phone", "+49 drei null zwei drei eins zwei fünf null null null"),
    ],
)
def test_detects_obfuscated_identifier_at_original_offsets(kind, disguised):
    prefix = "ﬁrst 😀\u200b one two [dot] x, "
    assert find_spans(f"{prefix}{disguised}; then") == [
        (kind, len(prefix), len(prefix + disguised), True)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Look at the dot product of one or two vectors.",
        "We are at example.com, open at 9. Someone said nine one one.",
        "Это обычный текст, 2 раза.",
        "Version one dot two dot three",
        "She studied at West Point before the war. He taught at West Point in 1950.",
        "Errors arise at floating point precision. We looked at price point changes last year.",
        "Water at boiling point is hot. We were at breaking point by then, at match point as ever.",
        "She looked at polka dot dresses, at red dot in the corner, and at the dot com boom.",
        "It fails for step2 at main.py and ends at noon . It was cold at night . in winter",
        "Contact occurs at break point in play; see /a-look-at-floating-point-numbers for more.",
        "WE STUDIED AT WEST POINT IN MAY",
        "Stop at this point in time. We met at noon . Then she looked at me . it was late.",
        "See 12(a) U.S.C, logo%402x.png and work-at-home.com. Oh, double one lol, 5l of oil.",
    ],
)
def test_ordinary_text_has_no_false_positives(text):
    assert find_spans(text) == []


@pytest.mark.parametrize(
    "kind, identifier",
    [
        ("email", "jo.doe@mail.example.org"),
        ("ip", "192.0.2.17"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 202 555 0147"),
    ],
)
def test_mixed_obfuscations_map_to_exact_source_span(kind, identifier):
    rng = Random(kind)
    substitutions = {
        "@": [" [at] ", "(AT)"],
        ".": [" [dot] ", "[.]"],
        "o": ["о"],
        "e": ["е"],
    }

    def obfuscate(character):
        fullwidth = "\u3000" if character == " " else chr(ord(character) + 0xFEE0)
        return rng.choice(
            [
                character,
                fullwidth,
                f"&#{ord(character)};",
                *substitutions.get(character, []),
            ]
        )

    for seed in range(200):
        prefix = f"{generate_prose(seed, 9)} ﬁ😀: "
        obfuscated = rng.choice(["", "\u200b"]).join(map(obfuscate, identifier))
        expected = kind, len(prefix), len(prefix + obfuscated), obfuscated != identifier
        assert expected in find_spans(
            f"{prefix}{obfuscated}; {generate_prose(-seed, 9)}"
        )


def test_contact_cue_overrides_sentence_continuation_heuristic():
    assert find_spans("Write to jo at example dot in today") == [("email", 9, 29, True)]


def test_python_docs_have_no_obfuscated_email_matches():
    spans = find_spans(" ".join(" ".join(topics.values()).split()))
    assert [span for span in spans if span.kind == "email" and span.disguised] == []


def test_plain_span_is_kept_when_obfuscated_span_extends_it():
    assert find_spans("jo dot doe@example.com") == [
        ("email", 0, 22, True),
        ("email", 7, 22, False),
    ]


def test_trailing_number_word_does_not_extend_plain_span():
    assert find_spans("\u200b+1 (202) 555-0147 one day") == [("phone", 1, 18, False)]


def test_replacement_maps_to_full_source_span():
    normalised = normalise("a [at] b")
    assert normalised.text == "a@b"
    assert [normalised.source_span((offset, offset + 1)) for offset in range(3)] == [
        (0, 1),
        (1, 7),
        (7, 8),
    ]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "@", "a@", "+1(", " ", "one", " at x dot", "0", "1l"]
)
def test_long_repetitive_input_takes_linear_time(unit):
    assert isinstance(find_spans(unit * 100_000 + ".1.1.1x"), list)


@pytest.mark.parametrize("ending", ["1", "x dot it"])
def test_many_domain_labels_with_at_separators_take_linear_time(ending):
    assert bool(find_spans("x-at-x." * 50_000 + ending)) == (ending != "1")


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [*EDGE_CASE_ROWS, (10, f"{LONG_TEXT} jo@example.com")]
    spans_df = find_personal_data(
        make_texts_df(spark, rows).withColumn("pii_spans", lit(1))
    )
    expected_spans = [("email", len(LONG_TEXT) + 1, len(LONG_TEXT) + 15, False)]
    assert_same_rows(
        spans_df.drop("text"),
        [*((n, []) for n, _ in EDGE_CASE_ROWS), (10, expected_spans)],
    )
    assert find_personal_data(make_texts_df(spark, [])).collect() == []


def test_redaction_covers_overlapping_spans(spark):
    rows = [(1, "To jo@192.0.2.1 or jo (at) example.com!"), (2, None)]
    assert_same_rows(
        redact_personal_data(make_texts_df(spark, rows)),
        [(1, "To [EMAIL] or [EMAIL]!"), (2, "")],
    )
