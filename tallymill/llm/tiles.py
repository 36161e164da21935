"""Exhaustive top-k search over tiles, each pairing a query block with a candidate shard."""

from collections.abc import Callable
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.llm.batches import configure_arrow_tasks
from tallymill.sources.workspace import materialize

# Output schema of a per-tile search. `row_hash` is the hash of the query row.
SEARCH_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["query_id", "row_hash", "found_id", "score"], pa.int64())
)


def search_in_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    *,
    blocks: int,
    shards: int,
) -> DataFrame:
    """Return each query's top `k` matches as `query_id`, `rank`, `found_id` and `score`.

    Both sides are partitioned by `row_hash`, and `search_fn` is called for each (block, shard)
    pair. A first pass searches sqrt(`shards`) shards. For the remaining shards, a query's `to_beat`
    is the score a candidate must exceed to enter the top `k`, or null if there is no threshold yet.
    Ties are broken by the smaller id.
    """
    configure_arrow_tasks(queries.sparkSession)
    blocks, shards = max(blocks, 1), max(shards, 1)
    query_key = struct("query_id", "row_hash").alias("query")
    first_pass_shards = isqrt(shards)

    def search_shards(
        query_df: DataFrame, candidate_df: DataFrame, num_shards: int
    ) -> DataFrame:
        return _cogroup_tiles(query_df, candidate_df, blocks, num_shards).applyInArrow(
            search_fn, from_arrow_schema(SEARCH_RESULT_SCHEMA)
        )

    def select_top_k(matches: DataFrame) -> DataFrame:
        rank_window = Window.partitionBy("query_id", "row_hash").orderBy(
            desc("score"), "found_id"
        )
        return matches.withColumn("rank", row_number().over(rank_window)).where(
            col("rank") <= k
        )

    is_first_pass = pmod("row_hash", lit(shards)) < first_pass_shards
    initial_queries = queries.withColumn("to_beat", lit(None).cast("long"))
    top_k = select_top_k(
        search_shards(
            initial_queries, candidates.where(is_first_pass), first_pass_shards
        )
    )
    if shards > first_pass_shards:
        top_k = materialize(top_k)
        # Subtract 1 from the k-th score, since a candidate with a smaller id can still win a tie.
        thresholds = top_k.where(col("rank") == k).select(
            query_key, (col("score") - 1).alias("to_beat")
        )
        bounded_queries = (
            queries.select("*", query_key)
            .join(thresholds, "query", "left")
            .drop("query")
        )
        matches = search_shards(
            bounded_queries,
            candidates.where(~is_first_pass),
            shards - first_pass_shards,
        )
        top_k = select_top_k(matches.union(top_k.drop("rank")))
    return top_k.select("query_id", "rank", "found_id", "score")


def _cogroup_tiles(
    queries: DataFrame, candidates: DataFrame, blocks: int, shards: int
) -> PandasCogroupedOps:
    num_partitions = min(
        blocks * shards,
        int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def hash_to_bucket(num_buckets: int) -> Column:
        # Rehash, since the rows may already have been filtered by `row_hash` modulo the shard count.
        return pmod(xxhash64("row_hash"), lit(num_buckets))

    def replicate_to_buckets(num_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(num_buckets - 1)))

    def group_by_tile(df: DataFrame, block: Column, shard: Column) -> GroupedData:
        # Re-alias the columns to avoid ambiguity when both sides derive from the same DataFrame.
        df = df.toDF(*df.columns).withColumn("block", block).withColumn("shard", shard)
        df = df.withColumn("tile", (col("block") * shards + col("shard")).cast("int"))
        # Tiles are compute-heavy for their size, so assign them to partitions round-robin. Hash
        # partitioning would give some tasks several tiles and others none.
        return df.repartitionById(num_partitions, "tile").groupBy("tile")

    query_tiles = group_by_tile(
        queries, hash_to_bucket(blocks), replicate_to_buckets(shards)
    )
    return query_tiles.cogroup(
        group_by_tile(candidates, replicate_to_buckets(blocks), hash_to_bucket(shards))
    )
