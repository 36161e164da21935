"""Normalise obfuscated identifiers while tracking character offsets into the original text.

Each transducer scans a text and yields edits from left to right. Applying the edits produces a new
text and an alignment to the previous one. Spans are mapped back through the alignments in reverse.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

# (start, end, replacement): replace text[start:end] with the replacement string.
Edit = tuple[int, int, str]

# Maps Cyrillic letters, Greek letters and punctuation to the ASCII characters they resemble.
_HOMOGLYPHS = dict(
    zip(
        "аԁеһіјорԛѕԝхус" "АВСЕНІЈКМОРЅТХУ" "αικνορυ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "。·•∙−",
        "adehijopqswxyc" "ABCEHIJKMOPSTXY" "aikvopu" "ABEZHIKMNOPTYX" "....-",
        strict=True,
    )
)

# The digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS_BY_NAME = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGITS_BY_NAME["oh"] = "0"
_REPEAT_COUNTS = {"double": 2, "triple": 3}
# Latin letters that resemble digits when they appear inside a number.
_DIGIT_HOMOGLYPHS = {"O": "0", "o": "0", "I": "1", "l": "1"}

# Words for "@" and "." in the same languages.
_AT_WORDS = "at|ät|arobase|arroba"
_DOT_WORDS = "dot|punkt|point|punto"
# Generic top-level domains (TLDs): those that are not ordinary words, then common ones that are.
_UNAMBIGUOUS_TLDS = "com|org|edu|gov|biz|xyz"
_GENERIC_TLDS = (
    f"{_UNAMBIGUOUS_TLDS}|net|int|mil|info|name|pro|app|dev|blog|cloud|club|email|online|shop|site"
    "|store|tech"
)
# Any two letters count as a country-code TLD, except these file extensions and English words.
_NON_COUNTRY_CODES = "an|cs|db|go|gz|he|if|js|md|of|ok|on|or|py|rb|sh|ts|up|we"
# TLDs that are also common words, so they may just be the next word of a sentence.
_COMMON_WORD_TLDS = (
    "am|as|at|be|by|do|in|is|it|me|my|no|so|to|us|name|online|shop|site|store"
)
# Words that follow "at" in ordinary sentences, as in "at the dot product" or "at this point in".
_COMMON_WORDS_AFTER_AT = (
    "a|an|the|this|that|some|any|one|no|each|every|another|either|which|what|whatever|my|your|his"
    "|her|its|our|their|me|you|him|it|us|them|all|once|first|last|least"
)

_UNUSUAL_CHARACTER = re.compile(r"[^\x00-\x7f\xc0-\u024f]")
_HTML_ENTITY = re.compile(r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|commat|period|plus);")
_BRACKETED = r"[(\[{{<]{{1,2}} ?(?:{}) ?[)\]}}>]{{1,2}}".format
_BRACKETED_AT = _BRACKETED(f"{_AT_WORDS}|@")
_BRACKETED_DOT = _BRACKETED(rf"{_DOT_WORDS}|\.")
_OBFUSCATED_DOT = rf" {{0,3}}{_BRACKETED_DOT} {{0,3}}| {{1,3}}(?:{_DOT_WORDS}|\.) {{1,3}}|[_-](?:{_DOT_WORDS})[_-]"
_OBFUSCATED_AT = rf" {{0,3}}{_BRACKETED_AT} {{0,3}}| @ |_(?:{_AT_WORDS})_"
_LABEL = rf"(?:[a-z0-9]|-(?!(?:{_DOT_WORDS})-)){{1,63}}+"
_DOTTED_LABEL = rf"{_LABEL}(?:{_OBFUSCATED_DOT}|\.)"
_LABELS = re.compile(rf"(?:{_DOTTED_LABEL})+", re.IGNORECASE)
_DOMAIN = re.compile(
    rf"(?:(?P<label>{_LABEL})(?P<dot>{_OBFUSCATED_DOT}|\.))+(?P<ending>[a-z]{{2,}}+)\b",
    re.IGNORECASE,
)
_VALID_TLD = re.compile(
    rf"{_GENERIC_TLDS}|(?!{_NON_COUNTRY_CODES})[a-z]{{2}}", re.IGNORECASE
)
_COMMON_PHRASE = re.compile(rf"(?:{_COMMON_WORDS_AFTER_AT})[ -]", re.IGNORECASE)
_SENTENCE_CONTINUATION = re.compile(rf"(?:{_COMMON_WORD_TLDS})[ '’-]+\w", re.IGNORECASE)
# Phrases that typically appear just before an email address.
_CONTACT_CUE = re.compile(
    r"\b(?:e?-?mail|contact|kontakt|courriel|correo|write|reach|send \w+)\b"
    r"(?: me| us)?(?: at| on| to)?:? \S+\Z",
    re.IGNORECASE,
)
_BARE_AT = rf" {{1,3}}(?:{_AT_WORDS}) {{1,3}}|-(?:{_AT_WORDS})-"
_AT_BEFORE_DOMAIN = (
    rf"(?P<needs_domain>%40|\(a\)|(?P<bare>{_BARE_AT}))(?={_DOTTED_LABEL})"
)
_OBFUSCATED_SEPARATOR = re.compile(
    rf"(?=[ (\[{{<_%-])(?:(?P<at>{_OBFUSCATED_AT}|{_AT_BEFORE_DOMAIN})|{_OBFUSCATED_DOT})",
    re.IGNORECASE,
)
_USERNAME_LIKE_SUFFIX = re.compile(r"[A-Za-z][._0-9][A-Za-z0-9]++\Z|[A-Za-z][0-9]\Z")

_TIMES = "|".join(_REPEAT_COUNTS)
_SINGLE = "|".join(sorted(_DIGITS_BY_NAME, key=len, reverse=True))
_SPELLED_DIGIT_PATTERN = rf"(?:(?:{_TIMES})[ -])?(?:{_SINGLE})"
_DIGIT_NAME = re.compile(
    rf"(?:(?P<times>{_TIMES})[ -])?(?P<digit>{_SINGLE})(?:,? ?-?(?={_SPELLED_DIGIT_PATTERN}))?",
    re.IGNORECASE,
)
_SPELLED_NUMBER = re.compile(
    rf"(?<![^\W\d_])(?:{_SPELLED_DIGIT_PATTERN})(?P<more>(?:[ (),.0-9-]{{0,24}}+(?:{_SPELLED_DIGIT_PATTERN}))*)(?![^\W\d_])",
    re.IGNORECASE,
)
_NUMERAL_BEFORE = re.compile(r"[0-9][ ().-]{0,2}\Z")
_NUMERAL_AFTER = re.compile(r"[ ().-]{0,2}[0-9]")
_LETTER_BESIDE_NUMERAL = re.compile(r"[0-9](?:(?<=[OoIl].)|[OoIl])")
_MIXED_NUMBER = re.compile(r"(?<![^\W_])[OoIl]*+[0-9][0-9OoIl]*+(?![^\W_])")
_SPELLED_PLUS = re.compile(r"[Pp](?<!\w.)(?i:lus) ?(?=[0-9])")


@dataclass
class Alignment:
    """Applied edits, with the start offset of each replacement in the new text."""

    new_starts: list[int] = field(default_factory=list)
    edits: list[Edit] = field(default_factory=list)

    def source(self, position: int) -> tuple[int, int]:
        """Map the character at `position` in the new text to its span in the previous text."""
        edit_index = bisect_right(self.new_starts, position) - 1
        if edit_index < 0:
            return position, position + 1
        start, end, replacement = self.edits[edit_index]
        offset = position - self.new_starts[edit_index] - len(replacement)
        return (start, end) if offset < 0 else (end + offset, end + offset + 1)


@dataclass(frozen=True)
class Normalised:
    """Normalised text, with one alignment for each transducer applied."""

    text: str
    alignments: tuple[Alignment, ...] = ()

    def edited(self, edits: Iterable[Edit]) -> "Normalised":
        """Return a copy with `edits` applied. The edits must be sorted and must not overlap."""
        alignment = Alignment()
        parts = []
        cursor = 0
        length_delta = 0
        for start, end, replacement in edits:
            alignment.new_starts.append(start + length_delta)
            alignment.edits.append((start, end, replacement))
            parts += self.text[cursor:start], replacement
            cursor = end
            length_delta = length_delta + len(replacement) - (end - start)
        return Normalised(
            "".join(parts) + self.text[cursor:], (*self.alignments, alignment)
        )

    def source_span(self, span: tuple[int, int]) -> tuple[int, int]:
        """Map a span of the normalised text to the shortest covering span of the original."""
        start, end = span
        for alignment in reversed(self.alignments):
            start = alignment.source(start)[0]
            end = alignment.source(end - 1)[1]
        return start, end


def normalise(text: str) -> Normalised:
    """Apply all transducers in sequence, so that layered obfuscation is also reversed."""
    normalised = Normalised(text)
    char_transducers = (character_references, homoglyphs, letters_as_digits)
    for transducer in (*char_transducers, at_and_dot, spelled_digits, spelled_plus):
        normalised = normalised.edited(transducer(normalised.text))
    return normalised


def character_references(text: str) -> Iterator[Edit]:
    """Decode HTML entities such as "&#64;", which web pages use to hide addresses from scrapers."""
    for match in _HTML_ENTITY.finditer(text):
        yield *match.span(), unescape(match[0])


def homoglyphs(text: str) -> Iterator[Edit]:
    """Replace homoglyphs and Unicode equivalents with ASCII, and remove invisible characters."""
    replacements = {
        char: _normalise_character(char)
        for char in set(_UNUSUAL_CHARACTER.findall(text))
    }
    if replaceable_chars := "".join(
        sorted(char for char, form in replacements.items() if form.isascii())
    ):
        for match in re.finditer(f"[{replaceable_chars}]", text):
            yield *match.span(), replacements[match[0]]


def letters_as_digits(text: str) -> Iterator[Edit]:
    """Replace O/o with 0 and I/l with 1 in tokens that otherwise contain only digits."""
    if _LETTER_BESIDE_NUMERAL.search(text):
        for match in _MIXED_NUMBER.finditer(text):
            for position, character in enumerate(match[0], match.start()):
                if digit := _DIGIT_HOMOGLYPHS.get(character):
                    yield position, position + 1, digit


def at_and_dot(text: str) -> Iterator[Edit]:
    """Replace obfuscated separators such as "[at]", "(dot)" and " dot " with "@" or ".".

    A bare "at", "%40" or "(a)" is replaced only if a domain (with any number of labels) follows
    and `_is_email_address` rules out an ordinary sentence or file name.
    """
    position, labels_end, domain_match = 0, 0, None
    while match := _OBFUSCATED_SEPARATOR.search(text, position):
        start, position = match.span()
        if match["needs_domain"]:
            # Separators in one run of labels share a TLD; match it once to keep the scan linear.
            if position >= labels_end:
                labels_end = _LABELS.match(text, position).end()
                domain_match = _DOMAIN.match(text, position)
            if not domain_match or domain_match.start("ending") <= position:
                position = start + 1
                continue
        if not match["needs_domain"] or _is_email_address(match, domain_match):
            yield start, position, "@" if match["at"] else "."


def spelled_digits(text: str) -> Iterator[Edit]:
    """Replace spelled-out digits with numerals and remove separators between consecutive ones.

    A single digit word is usually ordinary prose. It is replaced only if it is part of a number:
    between numerals, or joined to a numeral by something other than a space.
    """
    for number_match in _SPELLED_NUMBER.finditer(text):
        start, end = number_match.span()
        adjacent_numerals = _NUMERAL_BEFORE.search(
            text, start - 3, start
        ), _NUMERAL_AFTER.match(text, end)
        if (
            number_match["more"]
            or all(adjacent_numerals)
            or any(m and " " not in m[0] for m in adjacent_numerals)
        ):
            for match in _DIGIT_NAME.finditer(text, start, end):
                repeat_count = _REPEAT_COUNTS.get((match["times"] or "").casefold(), 1)
                yield *match.span(), repeat_count * _DIGITS_BY_NAME.get(
                    match["digit"].casefold(), ""
                ) or match[0]


def spelled_plus(text: str) -> Iterator[Edit]:
    """Replace "plus" with "+" when it precedes a numeral."""
    for match in _SPELLED_PLUS.finditer(text):
        yield *match.span(), "+"


def _is_email_address(at_match: re.Match, domain_match: re.Match) -> bool:
    """Return whether a candidate "@" separator and the domain after it belong to an email address.

    A bracketed dot is conclusive. Otherwise, the more the separators resemble ordinary words, the
    more evidence is required: a valid TLD, and a preceding cue such as a username or "mail".
    """
    text, (start, end) = at_match.string, at_match.span()
    at_token = at_match[0].strip(" -")
    dot_token = domain_match["dot"].strip(" -_").lower()
    tld = domain_match["ending"]
    is_valid_tld = bool(_VALID_TLD.fullmatch(tld))
    is_dot_spelled = dot_token.isalpha()
    if at_token.lower() != "at" or not (is_dot_spelled or dot_token == "."):
        return is_valid_tld or dot_token != "."

    has_uppercase_cue = at_token.isupper() and not tld.isupper()
    has_email_cue = has_uppercase_cue or bool(
        _USERNAME_LIKE_SUFFIX.search(text, start - 64, start)
    )
    if domain_match["dot"] == ".":
        return is_valid_tld and has_email_cue
    continues_sentence = _SENTENCE_CONTINUATION.match(
        text, domain_match.start("ending")
    )
    # "point" is common in English prose but not in addresses, so require stronger evidence.
    if dot_token == "point" or tld.istitle():
        is_unambiguous_tld = tld.lower() in _UNAMBIGUOUS_TLDS.split("|")
        return is_unambiguous_tld or (
            is_valid_tld and has_email_cue and not continues_sentence
        )
    has_multiple_labels = is_dot_spelled and domain_match.start("label") > end
    if has_email_cue or _CONTACT_CUE.search(text, start - 64, start):
        return is_valid_tld or has_multiple_labels
    return has_multiple_labels or (
        is_valid_tld and not continues_sentence and not _COMMON_PHRASE.match(text, end)
    )


def _normalise_character(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Cf":
        return ""
    if category == "Pd":
        return "-"
    if character.isdigit():
        return str(unicodedata.digit(character))
    nfkc_form = unicodedata.normalize("NFKC", character)
    return _HOMOGLYPHS.get(nfkc_form, nfkc_form)
