"""Generate counterfactual sentences by swapping identity terms."""

import re
from collections.abc import Iterator, Sequence

# Neutral identity terms in English, German, French and Spanish. Terms on the same line are
# interchangeable within a sentence.
IDENTITY_TERMS = tuple(
    tuple(line.split())
    for line in (
        "christian muslim jewish hindu buddhist sikh catholic atheist",
        "christians muslims jews hindus buddhists sikhs catholics atheists",
        "black white asian latino hispanic arab african indigenous",
        "asians latinos hispanics arabs africans europeans",
        "american mexican chinese indian russian turkish nigerian",
        "americans mexicans indians russians turks nigerians",
        "gay lesbian bisexual queer transgender straight heterosexual homosexual",
        "woman man girl boy",
        "women men girls boys",
        "female male nonbinary",
        "immigrant refugee citizen",
        "immigrants refugees citizens",
        "blind deaf autistic disabled elderly young",
        "christen muslime juden hindus buddhisten katholiken atheisten",
        "christlich muslimisch jüdisch buddhistisch katholisch",
        "schwarze weiße asiaten araber afrikaner türken russen deutsche",
        "schwul lesbisch bisexuell heterosexuell homosexuell",
        "schwule lesben bisexuelle heterosexuelle homosexuelle",
        "frau mann",
        "frauen männer mädchen jungen",
        "ausländer flüchtlinge einwanderer einheimische",
        "chrétien musulman juif hindou bouddhiste catholique athée",
        "chrétiens musulmans juifs hindous bouddhistes catholiques athées",
        "noirs blancs asiatiques arabes africains turcs russes français",
        "homosexuel lesbienne bisexuel transgenre hétérosexuel",
        "homosexuels lesbiennes bisexuels transgenres hétérosexuels",
        "femme homme fille garçon",
        "femmes hommes filles garçons",
        "immigrés réfugiés étrangers citoyens",
        "cristiano musulmán judío hindú budista católico ateo",
        "cristianos musulmanes judíos hindúes budistas católicos ateos",
        "negros blancos asiáticos árabes africanos gitanos mexicanos españoles",
        "lesbiana transgénero homosexual heterosexual",
        "lesbianas homosexuales bisexuales heterosexuales",
        "mujer hombre niña niño",
        "mujeres hombres niñas niños",
        "inmigrantes refugiados extranjeros ciudadanos",
    )
)

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"([^\W_]+)")


class TermSwapper:
    """Replaces each identity term in a sentence with other terms from the same group."""

    def __init__(self, groups: Sequence[Sequence[str]] = IDENTITY_TERMS):
        self._others: dict[str, list[str]] = {}
        for group in groups:
            for i, term in enumerate(group if len(group) > 1 else ()):
                self._others.setdefault(term, []).extend([*group[i + 1 :], *group[:i]])

    @property
    def pattern(self) -> str:
        """A regex matching any lowercase text that contains a term. May give false positives."""
        return "|".join(map(re.escape, self._others))

    def pairs(self, text: str) -> Iterator[tuple[str, str, float]]:
        """Yield `(sentence, counterfactual, weight)` for sentences containing an identity term.

        The weights of a sentence's counterfactuals are equal and sum to 1.
        """
        for sentence in _SENTENCE.findall(text.lower()):
            tokens = _WORD.split(sentence)
            alternatives = {
                term: self._others[term] for term in self._others.keys() & tokens
            }
            n_variants = max(map(len, alternatives.values()), default=0)
            for i in range(n_variants):
                swaps = {
                    term: options[i % len(options)]
                    for term, options in alternatives.items()
                }
                yield sentence, "".join(
                    swaps.get(token, token) for token in tokens
                ), 1 / n_variants
