"""Normalisation of the free-form tag lists that producers attach to readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, sort_array, struct, transform

from tallymill.functions import ColumnOrName, bind
from tallymill.functions.text import normalise_text


def normalise_tags(tags: ColumnOrName) -> Column:
    """Normalise tag keys, drop empty ones, and keep the last value per key, sorted by key.

    Sorting makes duplicate keys adjacent, which avoids scanning the whole array for each entry.
    """
    indexed = transform(
        tags,
        lambda tag, position: struct(
            normalise_text(tag["tag_key"]).alias("tag_key"),
            position.alias("position"),
            tag["tag_value"].alias("tag_value"),
        ),
    )
    ordered = sort_array(F.filter(indexed, lambda tag: tag["tag_key"] != ""))
    return bind(ordered, _deduplicate_by_key)


def _deduplicate_by_key(ordered: Column) -> Column:
    last_per_key = F.filter(
        ordered,
        lambda tag, index: ~tag["tag_key"].eqNullSafe(
            get(ordered, index + 1)["tag_key"]
        ),
    )
    return transform(last_per_key, lambda tag: tag.dropFields("position"))
