"""Supplier name aliases: lookup, conflicts, chains and clusters.

The alias table maps a raw name variation (``ORG_NAME_VARIATION``) to a canonical name
(``ORG_NAME``). Matching is exact text: no trimming, case folding or Unicode
normalization. A variation listed with several canonical names, or listed twice,
multiplies the rows of every lookup, as a plain left join does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.operators.components import connected_components
from procurelens.session import materialize

CANONICAL = "ORG_NAME"
VARIATION = "ORG_NAME_VARIATION"


def clean_aliases(aliases: DataFrame) -> DataFrame:
    """Alias rows with both names present; repeated rows kept."""
    return (aliases.where(F.col(CANONICAL).isNotNull() & F.col(VARIATION).isNotNull())
            .select(CANONICAL, VARIATION))


def normalize_names(df: DataFrame, name: str, aliases: DataFrame, out: str) -> DataFrame:
    """Add ``out``: the canonical name of each alias row matching ``name``, else ``name``.

    Single hop; one output row per matching alias row. NULL stays NULL.
    """
    lookup = clean_aliases(aliases).select(
        F.col(VARIATION).alias("_alias_variation"), F.col(CANONICAL).alias("_alias_canonical"))
    joined = df.join(lookup, F.col(name) == F.col("_alias_variation"), "left")
    return (joined.withColumn(out, F.coalesce(F.col("_alias_canonical"), F.col(name)))
            .drop("_alias_variation", "_alias_canonical"))


def canonical_names(aliases: DataFrame) -> DataFrame:
    """Distinct canonical names of usable alias rows, as column ``canonical_name``."""
    return clean_aliases(aliases).select(F.col(CANONICAL).alias("canonical_name")).distinct()


def alias_conflicts(aliases: DataFrame) -> DataFrame:
    """Variations mapped to two or more distinct canonical names."""
    return (clean_aliases(aliases).groupBy(VARIATION)
            .agg(F.count_distinct(CANONICAL).alias("canonical_names"),
                 F.count(F.lit(1)).alias("alias_rows"))
            .where(F.col("canonical_names") >= 2))


def name_map(raw_names: DataFrame, aliases: DataFrame) -> DataFrame:
    """For distinct raw names (column ``raw_name``), every canonical name the lookup gives."""
    pairs = clean_aliases(aliases).select(
        F.col(VARIATION).alias("_v"), F.col(CANONICAL).alias("_c")).distinct()
    return (raw_names.join(pairs, F.col("raw_name") == F.col("_v"), "left")
            .select("raw_name",
                    F.coalesce(F.col("_c"), F.col("raw_name")).alias("normalized_name"),
                    F.col("_c").isNotNull().alias("is_aliased")))


def match_rates(facts: DataFrame, name: str, aliases: DataFrame, source: str) -> DataFrame:
    """Rows, named rows and rows whose name is a known variation, for one source."""
    variations = clean_aliases(aliases).select(F.col(VARIATION).alias("_v")).distinct()
    flagged = facts.select(name).join(variations, F.col(name) == F.col("_v"), "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(name).alias("named_rows"),
        F.count("_v").alias("matched_rows"),
    ).select(F.lit(source).alias("source"), "rows", "named_rows", "matched_rows")


def _jump(single: DataFrame) -> DataFrame:
    """Where each name ends up that leads to one other only, and after how many links.

    ``single`` holds ``node``, ``to`` and ``hops``. Every round doubles the links a name has followed, so after
    as many rounds as the number of names has binary digits only names led into a cycle still
    stand at one that leads on; these are left out.
    """
    jumps = materialize(single, "alias-jumps")
    for _ in range(jumps.count().bit_length()):
        onward = jumps.select(F.col("node").alias("to"), F.col("to").alias("further"), F.col("hops").alias("more"))
        followed = materialize(jumps.join(onward, "to", "left").select("node", "to", "hops", "further", "more"), "alias-jumps")
        jumps = followed.select("node", F.coalesce("further", "to").alias("to"), (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"))
        if followed.where(F.col("further").isNotNull()).isEmpty():
            break
    return jumps.join(single.select(F.col("node").alias("to")), "to", "left_anti")


def _fewest(paths: DataFrame) -> DataFrame:
    return paths.groupBy("node", "to").agg(F.min("hops").alias("hops"))


def alias_chain_closure(aliases: DataFrame) -> DataFrame:
    """Follow variation-to-canonical links to the names that link nowhere further.

    Returns ``variation``, ``terminal_name`` and ``hops``, the links on a shortest way. Variations
    that reach only cycles give no row. Chains of names with one successor are followed by doubling;
    only between the names with several are ways compared, by doubling as well. So the number of
    rounds grows with the logarithm of the longest chain, and no name's way is kept link by link.
    """
    edges = materialize(
        clean_aliases(aliases).where(F.col(CANONICAL) != F.col(VARIATION))
        .select(F.col(VARIATION).alias("node"), F.col(CANONICAL).alias("to"), F.lit(1).cast("long").alias("hops")).distinct(), "alias-links")
    successors = edges.groupBy("node").agg(F.count(F.lit(1)).alias("successors"))
    forks = successors.where("successors > 1").select("node")
    jumps = materialize(_jump(edges.join(forks, "node", "left_anti")), "alias-jumps")

    # From each fork to whatever its successors lead to: a fork or a name without successors.
    onward = jumps.select(F.col("node").alias("to"), F.col("to").alias("end"), F.col("hops").alias("more"))
    dead_ends = successors.where("successors = 1").select(F.col("node").alias("to"))
    stops = _fewest(edges.join(forks, "node", "left_semi").join(onward, "to", "left")
                    .select("node", F.coalesce("end", "to").alias("to"), (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"))
                    .join(dead_ends, "to", "left_anti"))
    ways = materialize(stops, "alias-ways")
    state = None
    while state != (state := tuple(ways.agg(F.count(F.lit(1)), F.sum("hops")).first())):
        onward = ways.select(F.col("node").alias("to"), F.col("to").alias("end"), F.col("hops").alias("more"))
        longer = ways.join(onward, "to").select("node", F.col("end").alias("to"), (F.col("hops") + F.col("more")).alias("hops"))
        ways = materialize(_fewest(ways.unionByName(longer)), "alias-ways")

    final = ways.select(F.col("node").alias("to"), F.col("to").alias("end"), F.col("hops").alias("more"))
    through = jumps.join(final, "to").select("node", F.col("end").alias("to"), (F.col("hops") + F.col("more")).alias("hops"))
    found = _fewest(jumps.unionByName(ways).unionByName(through)).join(successors.select(F.col("node").alias("to")), "to", "left_anti")
    return found.select(F.col("node").alias("variation"), F.col("to").alias("terminal_name"), "hops")


def name_clusters(aliases: DataFrame) -> DataFrame:
    """Connected components of the undirected alias graph, named by their smallest name.

    Returns ``name``, ``cluster``, ``cluster_size``. The number of rounds grows with the logarithm of the longest
    chain of aliases.
    """
    parts = connected_components(clean_aliases(aliases), CANONICAL, VARIATION)
    labels = (aliases.select(F.explode(F.array(CANONICAL, VARIATION)).alias("name"))
              .where(F.col("name").isNotNull()).distinct()
              .join(parts, F.col("name") == F.col("node"), "left")
              .select("name", F.coalesce("component", "name").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("name", F.col("label").alias("cluster"), "cluster_size")
