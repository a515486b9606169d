"""Identity resolution: find duplicate customer accounts by fuzzy name matching."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    lag,
    left,
    lit,
    right,
    sequence,
    shiftright,
    substr,
    xxhash64,
)

from tillhouse.functions.dates import day_of
from tillhouse.functions.text import normalize_name
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import Lookup
from tillhouse.session import shuffle_partitions
from tillhouse.sources.scratch import stage

# Normalized names that don't identify a customer and are excluded from matching.
PLACEHOLDER_NAMES = ("", "sin nombre")

MAX_DAYS_APART = 30

# Number of segments per name, used for blocking to cheaply narrow down where an edit could be.
NAME_PARTS = 4


def identity_groups(
    raw_customers: DataFrame, max_days_apart: int = MAX_DAYS_APART
) -> DataFrame:
    """Assign each customer to an identity group, returning the group's lowest id and its size.

    Two customers match if their names are within an edit distance of one code point and they signed
    up within `max_days_apart` of each other. Groups are the connected components of those matches.
    """
    customers = raw_customers.select(
        "id", normalize_name("nombre").alias("name"), day_of("fechaalta").alias("day")
    )
    is_matchable = col("day").isNotNull() & ~col("name").isin(*PLACEHOLDER_NAMES)
    nodes = stage(_group_by_name_and_day(customers.where(is_matchable), max_days_apart))
    components = connected_components(
        _build_name_edges(_find_match_candidates(nodes), max_days_apart)
    )
    matched_nodes = (
        nodes.join(components, "node", "left")
        .where(col("component").isNotNull() | (col("run_members") > 1))
        .withColumn("component", coalesce("component", "node"))
    )
    groups = matched_nodes.groupBy("component").agg(
        F.min("node").alias("group_id"), F.sum("members").alias("group_size")
    )
    node_groups = Lookup(groups, ["component"]).attach(matched_nodes)
    group_lookup = Lookup(
        node_groups.select("name", "day", "group_id", "group_size"), ["name", "day"]
    )
    return group_lookup.attach(customers, "left").select(
        "id",
        coalesce("group_id", "id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _group_by_name_and_day(customers: DataFrame, max_days_apart: int) -> DataFrame:
    """Aggregate to one row per name and day, and sessionize each name's sign-ups into runs.

    A gap above `max_days_apart` starts a new run. Each run is one `node`, identified by its lowest
    id, so even a very common name has at most one row per day and forms no long chain of edges.
    """
    name_window = Window.partitionBy("name").orderBy("day")
    run_window = Window.partitionBy("name", "run")
    is_run_start = datediff("day", lag("day").over(name_window)) > max_days_apart
    return (
        customers.groupBy("name", "day")
        .agg(F.min("id").alias("node"), count("*").alias("members"))
        .withColumn("run", count_if(is_run_start).over(name_window))
        .withColumns(
            {
                "node": F.min("node").over(run_window),
                "run_members": F.sum("members").over(run_window),
            }
        )
        .drop("run")
    )


def _find_match_candidates(nodes: DataFrame) -> DataFrame:
    """Return each row's name segments (`part`) whose blocking key is shared with another node.

    The blocking key hashes the text before and after the segment. A single edit leaves that text
    intact, so no match is missed, and a few keys can prune a name that would otherwise generate
    dozens of patterns. Segment boundaries are based on the shorter of two names, so each name emits
    keys for both its own length and its length minus one.
    """
    part = col("part")
    length_diff = col("surplus")
    length = F.length("name") - length_diff
    start, end = (
        floor(length * boundary / NAME_PARTS).cast("int")
        for boundary in (part, part + 1)
    )
    blocking_key = xxhash64(
        length, part, left("name", start), right("name", length - end)
    )
    segments = (
        nodes.select("node", "name", "day", explode(lit([0, 1])).alias("surplus"))
        .withColumn("part", explode(lit(list(range(NAME_PARTS)))))
        .withColumns(
            {
                "around": blocking_key,
                "first_slot": start * 2,
                "last_slot": end * 2 + length_diff,
            }
        )
    )
    blocks = segments.groupBy("around").agg(
        (F.min("node") != F.max("node")).alias("several")
    )
    shared_keys = Lookup(blocks.where("several").select("around"), ["around"])
    # Use a fixed partition count, because these few rows are exploded into many downstream.
    return (
        shared_keys.attach(segments, "left_semi")
        .repartition(shuffle_partitions(nodes.sparkSession), "node")
        .groupBy("node", "name", "day", "part")
        .agg(
            F.min("first_slot").alias("first_slot"),
            F.max("last_slot").alias("last_slot"),
        )
    )


def _build_name_edges(candidates: DataFrame, max_days_apart: int) -> DataFrame:
    """Build edges `(a, b)` that preserve match connectivity without pairwise comparison.

    A pattern is a name with a wildcard slot that either replaces a code point or sits between two.
    Two names are within an edit distance of one if and only if they share a pattern. All names with
    the same pattern match, so it is enough to link each to its predecessor by sign-up date.
    Patterns are shuffled as 128-bit hashes, so their size is independent of name length.
    """
    # Slot 2i is an insertion before code point i; slot 2i + 1 is a substitution of it.
    slots = candidates.withColumn("slot", explode(sequence("first_slot", "last_slot")))
    prefix = left("name", shiftright("slot", 1))
    suffix = substr("name", shiftright(col("slot") + 1, 1) + 1)
    patterns = slots.select(
        "node",
        "day",
        xxhash64(lit(1), prefix, suffix).alias("high"),
        xxhash64(lit(2), prefix, suffix).alias("low"),
    )
    pattern_window = Window.partitionBy("high", "low").orderBy("day", "node")
    candidate_edges = patterns.select(
        lag("node").over(pattern_window).alias("a"),
        col("node").alias("b"),
        datediff("day", lag("day").over(pattern_window)).alias("days_apart"),
    )
    return candidate_edges.where(col("days_apart") <= max_days_apart).select("a", "b")
