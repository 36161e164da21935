"""User navigation analysis: frequent event sequences and PageRank over page transitions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    length,
    lit,
    map_from_arrays,
    nullif,
    split,
    transform,
    when,
)

from tallymill.functions import all_not_null
from tallymill.functions.numeric import safe_divide
from tallymill.functions.text import normalise_text
from tallymill.operators.pagerank import pagerank
from tallymill.operators.running import with_previous_row, with_running_totals
from tallymill.operators.sessions import SESSION_GAP
from tallymill.operators.subsequences import mine_frequent_subsequences
from tallymill.plans.inputs import read_user_events
from tallymill.plans.scope import ALL_DAYS, Scope
from tallymill.sources.workspace import materialize

# Event names, keyed by the single-letter symbol that encodes them in a pattern.
EVENT_NAMES_BY_SYMBOL = {
    "v": "view",
    "s": "search",
    "c": "cart",
    "p": "purchase",
    "e": "error",
}

_EVENT_ORDER = ("occurred_at", "event_id")


def frequent_event_paths(
    spark: SparkSession,
    input_dir: str,
    *,
    min_sessions: int = 20,
    min_percent: int = 1,
    scope: Scope = ALL_DAYS,
) -> DataFrame:
    """Mine frequent event subsequences of any length from user sessions.

    A session is a user's view, search, cart, purchase and error events up to a 30-minute gap. It
    supports a path such as 'view>cart' if it has those events in order, not necessarily adjacent.
    A path is reported if at least `min_sessions` sessions and `min_percent` of all sessions support
    it. `confidence` is its support divided by that of its prefix (the path without its last step).
    """
    event_name = normalise_text("event_name")
    events = (
        read_user_events(spark, input_dir, scope)
        .filter(event_name.isin(*EVENT_NAMES_BY_SYMBOL.values()))
        .select(
            col("user_id").alias("owner"),
            *_EVENT_ORDER,
            event_name.substr(1, 1).alias("symbol"),
        )
        .distinct()
    )
    counters = {
        "sequence": (~_is_within_session_gap()).cast("long"),
        "position": lit(1),
    }
    with_previous = with_previous_row(events, ["owner"], _EVENT_ORDER)
    session_events = with_running_totals(
        with_previous, ["owner"], _EVENT_ORDER, counters
    )

    name_lookup = map_from_arrays(
        lit(list(EVENT_NAMES_BY_SYMBOL)), lit(list(EVENT_NAMES_BY_SYMBOL.values()))
    )
    path = array_join(
        transform(split("pattern", ""), lambda symbol: name_lookup[symbol]), ">"
    )
    return mine_frequent_subsequences(
        session_events, "".join(EVENT_NAMES_BY_SYMBOL), min_sessions, min_percent
    ).select(
        path.alias("path"),
        length("pattern").alias("path_length"),
        col("sequences").alias("session_count"),
        col("owners").alias("user_count"),
        safe_divide("sequences", "prefix_sequences").alias("confidence"),
    )


def page_flow_importance(
    spark: SparkSession,
    input_dir: str,
    *,
    damping: float = 0.85,
    scope: Scope = ALL_DAYS,
) -> DataFrame:
    """Score each site's pages by PageRank over its visitors' page transitions.

    A transition occurs when a user's next event on a site is within 30 minutes and on another page.
    A page's `importance` is its PageRank within the site, with transitions as edges: the stationary
    probability of a random walk that follows an edge with probability `damping` and otherwise
    teleports to any page. Scores sum to 1 per site and are accurate to better than 1 in 10,000.
    """
    events = (
        read_user_events(spark, input_dir, scope)
        .filter(all_not_null("site_id", "page_path"))
        .select("user_id", "site_id", *_EVENT_ORDER, "page_path")
        .distinct()
    )
    source_page = when(
        _is_within_session_gap(), nullif("previous.page_path", "page_path")
    )
    transitions = materialize(
        with_previous_row(events, ["user_id", "site_id"], _EVENT_ORDER, ["page_path"])
        .groupBy("site_id", source_page, "page_path")
        .count()
        .toDF("graph", "source", "target", "weight")
    )
    pages = transitions.select("graph", col("target").alias("node"))
    return pagerank(
        pages, transitions.filter(all_not_null("source")), damping
    ).selectExpr(
        "graph AS site_id",
        "node AS page_path",
        "weight_in AS moves_in",
        "weight_out AS moves_out",
        "rank AS importance",
    )


def _is_within_session_gap() -> Column:
    return (col("occurred_at") < col("previous.occurred_at") + SESSION_GAP).eqNullSafe(
        True
    )
