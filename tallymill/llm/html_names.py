"""Classify HTML elements as boilerplate or content from their classes, ids and wording.

Boilerplate is anything that surrounds or interrupts an article: menus, notices, adverts, comments.
A name such as "cookie-banner" is unambiguous, while "side-effects" only resembles boilerplate.
"""

import re
from functools import lru_cache
from itertools import chain
from typing import NamedTuple


def word_set(text: str) -> frozenset[str]:
    """Split whitespace-separated text into a set of words."""
    return frozenset(text.split())


# Keywords in classes and ids, in order: user comments, strong boilerplate indicators, ambiguous
# boilerplate indicators, article content, and neutral terms for position, layout or ownership.
_COMMENT_WORDS = word_set("comment commentlist comments disqus")
_STRONG_BOILERPLATE_WORDS = _COMMENT_WORDS | word_set(
    "ad ads adsbygoogle advert advertisement adverts breadcrumb breadcrumbs footer masthead nav"
    " navbar newsletter pager pagination paywall popup promo sidebar signup sponsor sponsored"
    " subscribe toolbar topbar"
)
_BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | word_set(
    "advertising banner consent cookie cookies copyright disclaimer discussion foot gdpr login menu"
    " modal navigation notice overlay recommended related replies reply respond share sharing side"
    " skip social tags trending widget"
)
_CONTENT_WORDS = word_set("article body content entry main post prose story text")
_LAYOUT_WORDS = word_set(
    "area articles bar block blog bottom box btn button buttons col column container div form"
    " google gpt icons inline inner item items left li link links list message mobile module outer"
    " page panel posts reader right row section site slot stories thread top unit user wrap wrapper"
)
# Exclude "discussion" because many articles have their own discussion section.
_INDICATOR_WORDS = (_BOILERPLATE_WORDS | _CONTENT_WORDS | _LAYOUT_WORDS) - {
    "discussion"
}

# Common boilerplate phrases in English, German, French and Spanish.
BOILERPLATE_PHRASE = re.compile(
    r"©|\b(?:all rights reserved|(?:we use|site uses) cookies|our newsletter|sign up (?:for|now)"
    r"|subscribe (?:now|to our)|please log ?in|follow us|share (?:this|on)|read more|buy now"
    r"|sponsored content|related (?:articles|posts|stories)"
    r"|alle rechte vorbehalten|verwende[nt] cookies|jetzt (?:abonnieren|anmelden)|weiterlesen"
    r"|tous droits réservés|utilis\w+ des cookies|abonnez-vous|inscrivez-vous|lire la suite"
    r"|todos los derechos reservados|utiliza(?:mos)? cookies|suscríbete|regístrate|leer más)\b",
    re.IGNORECASE,
)
# Call-to-action button labels in the same languages.
CALL_TO_ACTION = re.compile(
    rf"{BOILERPLATE_PHRASE.pattern}|\b(?:accept|agree|allow|buy|dismiss|donate|got it|join|learn more|log ?in"
    r"|register|shop|sign up|subscribe|upgrade|abonnieren|akzeptieren|anmelden|kaufen|spenden"
    r"|accepter|acheter|aceptar|comprar)\b",
    re.IGNORECASE,
)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as "has-sidebar" or "comments-open" describe an element's state, not its role.
_MODIFIER_CLASS = re.compile(
    r"(?<![^\s-])(?:has|with|without|no|tag|category)-\S+"
    r"|(?<!\S)[a-z]++-(?:free|open|closed|enabled|disabled)(?!\S)"
)


class NameClassification(NamedTuple):
    """Flags for boilerplate (`furniture`), suspected boilerplate (`suspect`) and `content`.

    `blatant` is set if a name has a strong boilerplate keyword and only known indicator words, as
    in "ad-slot". `doubts` holds all boilerplate keywords found in the element's names.
    """

    furniture: bool = False
    blatant: bool = False
    suspect: bool = False
    content: bool = False
    header: bool = False
    doubts: frozenset[str] = frozenset()

    @property
    def comments(self) -> bool:
        """Whether the element's names indicate a comment section."""
        return not self.doubts.isdisjoint(_COMMENT_WORDS)

    @property
    def tops_the_page(self) -> bool:
        """Whether the element is a header or navbar, whose headline is likely the site name."""
        return self.header or not self.doubts.isdisjoint(
            ("banner", "nav", "navbar", "topbar")
        )


@lru_cache(maxsize=4096)
def read_names(classes: str, anchor: str, names_a_subject: bool) -> NameClassification:
    """Classify an element by its classes and its id (`anchor`).

    An id often repeats a heading, so it is inconclusive if it also contains unrecognised words. A
    single ambiguous keyword is also inconclusive on elements that are usually named after their
    topic (`names_a_subject`), such as sections and table cells.
    """
    class_names = _tokenise_names(classes)
    names = class_names + _tokenise_names(anchor)
    all_words = {word for words in names for word in words}
    suspect_names = [
        words for words in names if not _BOILERPLATE_WORDS.isdisjoint(words)
    ]
    conclusive_names = [
        words for words in suspect_names if _INDICATOR_WORDS.issuperset(words)
    ]
    is_strong_match = any(
        not _STRONG_BOILERPLATE_WORDS.isdisjoint(words) for words in conclusive_names
    )
    if names_a_subject or ["section"] in class_names:
        conclusive_names = [words for words in conclusive_names if len(words) > 1]
    is_boilerplate = (
        is_strong_match
        or bool(conclusive_names)
        or not _STRONG_BOILERPLATE_WORDS.isdisjoint(chain(*class_names))
    )
    return NameClassification(
        furniture=is_boilerplate,
        blatant=is_strong_match,
        suspect=bool(suspect_names) and not is_boilerplate,
        content=any(map(_is_content_name, names)),
        header=not all_words.isdisjoint(("header", "masthead")),
        doubts=_BOILERPLATE_WORDS & all_words,
    )


def _tokenise_names(names: str) -> list[list[str]]:
    names = _MODIFIER_CLASS.sub("", names).split()
    return [[word.lower() for word in _NAME_WORD.findall(name)] for name in names]


def _is_content_name(words: list[str]) -> bool:
    """The first telling word decides: "content-sidebar-wrap" does, "sidebar-content" does not."""
    keywords = (
        word for word in words if word in _CONTENT_WORDS or word in _BOILERPLATE_WORDS
    )
    return next(keywords, None) in _CONTENT_WORDS
