"""Column expressions and join helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    md5,
    split,
    struct,
    unhex,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
# In Spark regexes, \s matches exactly the six characters above.
WORD_PATTERN = r"\S+"

# With a hash and a few numbers per row, a table of this many rows takes well under 100 MB.
MAX_BROADCAST_ROWS = 500_000


def text_or_empty(name: str = "text") -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def extract_words(text: Column) -> Column:
    """Split `text` on ASCII whitespace into an array of non-empty words."""
    return array_remove(split(text, r"\s"), "")


def fingerprint(text: Column) -> Column:
    """Return a 128-bit hash; 64 bits would collide among the lines or texts of a large corpus."""
    return unhex(md5(text))


def pack_rows(docs: DataFrame, *top_level_cols: str) -> DataFrame:
    """Select `text` and `top_level_cols`, and pack all columns but `text` into a `_row` struct.

    This protects the input columns from being overwritten by intermediate columns.
    """
    other_cols = (
        col(_quote_identifier(name)) for name in docs.columns if name != "text"
    )
    return docs.select("text", *top_level_cols, struct(*other_cols).alias("_row"))


def unpack_rows(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of `docs` on `rows` from `pack_rows(docs)`, keeping the new `text`."""
    return rows.select("_row.*", "text").select(*map(_quote_identifier, docs.columns))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` has at most `MAX_BROADCAST_ROWS` rows.

    This triggers a count, and expects a materialised DataFrame with narrow, fixed-width rows.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
