"""Entity resolution that maps duplicate site registrations to a single master site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    nvl,
    regexp_replace,
    struct,
    trim,
)

from tallymill.operators.components import connected_components
from tallymill.operators.edit_distance import find_fuzzy_matches
from tallymill.operators.skew import lookup_join
from tallymill.sources.inputs import read_table
from tallymill.sources.stored import TableSpec
from tallymill.sources.workspace import materialize, resolve_output_dir, scratch_scope

SITE_MASTERS = TableSpec(
    "site_masters",
    "site_id bigint, match_count bigint, nearest_site_id bigint, nearest_distance int, "
    "group_size bigint, master_site_id bigint",
)


def match_duplicate_sites(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_edits: int = 2,
    chars_per_edit: int = 5,
) -> DataFrame:
    """Group sites by fuzzy name matching and overwrite the site-to-master mapping.

    Names are lowercased, and each run of ASCII punctuation and whitespace is collapsed to one
    space. Two sites match if their edit distance is at most `max_edits` and the shorter name has
    at least `chars_per_edit` characters per edit. Empty and null names never match. Transitive
    matches form a group whose master is the earliest-opened site; null dates sort last, and ties
    go to the smaller id. Each site also gets its match count and nearest match.
    """
    # In Spark regexes, both character classes match only ASCII.
    clean_name = trim(regexp_replace(lower("site_name"), r"[\s\p{Punct}]+", " "))
    sites = read_table(spark, input_dir, "sites").select(
        "site_id", "opened_on", nullif(clean_name, lit("")).alias("text")
    )
    masters = SITE_MASTERS.at(spark, resolve_output_dir(spark, output_dir))
    with scratch_scope():
        # Deduplicate names before matching, using the smallest site id to represent each name.
        by_name = sites.filter(isnotnull("text")).groupBy("text")
        names = materialize(
            by_name.agg(F.min("site_id").alias("id"), count("*").alias("sites"))
        )
        members = materialize(
            lookup_join(sites, names, ["text"], "left").selectExpr(
                "site_id", "opened_on", "coalesce(id, site_id) AS id"
            )
        )
        pairs = materialize(find_fuzzy_matches(names, max_edits, chars_per_edit))
        masters.replace(
            _add_match_stats(_add_match_groups(members, pairs), members, names, pairs)
        )
    return masters.read()


def _add_match_groups(members: DataFrame, pairs: DataFrame) -> DataFrame:
    roots = connected_components(pairs.select("id", "other_id")).withColumnRenamed(
        "node", "id"
    )
    with_root = lookup_join(members, roots, ["id"], "left").withColumn(
        "root", nvl("root", "id")
    )
    sort_key = struct(isnull("opened_on"), "opened_on", "site_id")
    groups = with_root.groupBy("root").agg(
        count("*").alias("group_size"),
        F.min(sort_key)["site_id"].alias("master_site_id"),
    )
    return materialize(lookup_join(with_root, groups, ["root"]))


def _add_match_stats(
    sites: DataFrame, members: DataFrame, names: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Add each site's match count and nearest match.

    Sites with the same name share a match count. The one with the smallest id is the nearest match
    of all the others.
    """
    edges = pairs.union(pairs.select("other_id", "id", "distance"))
    fuzzy_matches = lookup_join(
        edges, names.selectExpr("id AS other_id", "sites"), ["other_id"]
    )
    exact_matches = members.filter("site_id != id").selectExpr(
        "id", "site_id AS other_id", "0 AS distance", "1L AS sites"
    )
    match_stats = (
        fuzzy_matches.unionByName(exact_matches)
        .groupBy("id")
        .agg(
            F.sum("sites").alias("matches"),
            F.min(struct("distance", "other_id")).alias("near"),
        )
    )
    return lookup_join(sites, materialize(match_stats), ["id"], "left").selectExpr(
        "*",
        "zeroifnull(matches) AS match_count",
        "if(site_id = id, near.other_id, id) AS nearest_site_id",
        "if(site_id = id, near.distance, 0) AS nearest_distance",
    )
