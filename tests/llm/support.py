"""Small test corpora. All texts are synthetic."""

from random import Random

from tests.support.tables import create_df

DOCUMENT_COLUMNS = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_FUNCTION_WORDS = "the of and to in is that it for was".split()
_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()


def generate_prose(seed, num_words=60):
    """Generate sentences of synthetic words that score as ordinary text on every metric."""
    random = Random(seed)

    def generate_word(position):
        if random.random() < 0.3:
            word = random.choice(_FUNCTION_WORDS)
        else:
            word = "".join(random.choices(_SYLLABLES, k=random.randint(2, 4)))
        return word + "." * (position % 12 == 11 or position == num_words - 1)

    return " ".join(map(generate_word, range(num_words)))


def edited(text, num_changes, seed):
    """Return `text` with `num_changes` randomly chosen words replaced by new ones."""
    random, words = Random(seed), text.split()
    for position in random.sample(range(len(words)), num_changes):
        words[position] = f"new{random.getrandbits(40)}"
    return " ".join(words)


LONG_TEXT = generate_prose("long", 60_000)

# Null IDs and texts, duplicate rows and IDs, unusual whitespace and a very long text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "Ünï\u00a0çödé\u2028漢字 😀\x1c\x85 İK"),
    (6, generate_prose(6)),
    (6, generate_prose(6)),
    (6, generate_prose(7)),
    (None, generate_prose(8)),
    (None, None),
    (-9, LONG_TEXT),
]


def make_texts_df(spark, rows):
    """Create a DataFrame from `(doc_id, text)` rows."""
    return create_df(spark, rows, "doc_id bigint, text string")
