"""Mix sources to target weights by Pareto order sampling (Rosén, 1997), with built-in functions.

1. The word budget is allocated by weight, with a cap on how often a source is repeated.
2. Each document gets one copy for every full pass over its source that fits in the target.
3. The remaining words are converted to fixed sample sizes for the source's length classes.
   Stratifying by length preserves the length distribution and keeps the total close to the target.
4. Within a class, documents are ranked by random odds divided by their inclusion odds, and the
   first ones get an extra copy. A histogram of ranks locates the cutoff, avoiding a full sort.

Random numbers are hashes of the document and a seed, so reruns and task retries are deterministic.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    log,
    log2,
    map_from_arrays,
    nanvl,
    posexplode,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from martlet.llm.corpus import document_key, joined, unpack_doc, word_count
from martlet.operators.keyed import lookup_join
from martlet.sources.scratch import checkpoint_table

Weights = Mapping[str | None, float] | Sequence[float]

LENGTH_CLASSES_PER_DOUBLING = 4
# Bands per unit of log rank, coarse then fine. The final band holds at most 1/4096 of its class.
RANK_BANDS = (8, 1024)
_MAX_PROBABILITY = 1 - 1e-15


def build_mixing_plan(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, copies`` for each row of ``docs``.

    Sizes are in words. ``weights`` either maps sources to weights (unlisted sources get 0), or is
    a sequence assigned round-robin to the sources in code point order. A null source is treated as
    a separate source and sorts last. ``budget`` is the output size as a multiple of the corpus
    size. No document is selected more than ``max_copies`` times; a source's shortfall is
    redistributed to the others by weight. Within a length class, the probability of an extra copy
    is proportional to ``priority``, which defaults to the size; a null or negative priority ranks
    last.

    Null and blank texts have size 0 and no copies. Rows with the same id, text and source all
    count, and are sampled together. Other columns are ignored.
    """
    plan = _build_plan(docs, weights, budget, max_copies, priority, seed)
    exploded = plan.withColumn("row", explode(sequence(lit(1), "rows")))
    return exploded.select(
        "key.doc_id", "stratum.source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the mix from ``build_mixing_plan``: one full row per ``copy``, numbered from 1."""
    plan = _build_plan(docs, weights, budget, max_copies, priority, seed)
    selected = joined(
        docs, plan.filter("copies > 0").select("key", "copies"), "inner", "source"
    )
    return unpack_doc(selected, copy=explode(sequence(lit(1), "copies")))


def _build_plan(
    docs: DataFrame,
    weights: Weights,
    budget: float,
    max_copies: int,
    priority: Column | None,
    seed: int,
) -> DataFrame:
    weight_values = weights.values() if isinstance(weights, Mapping) else weights
    if not weight_values or min(weight_values) < 0 or budget < 0 or max_copies < 1:
        raise ValueError(
            "give weights and a budget that are not negative, and allow one copy"
        )
    units = checkpoint_table(_sampling_units(docs, priority))
    sources = _with_targets(_aggregate_sources(units), weights, budget, max_copies)
    ranked = _with_pareto_rank(
        lookup_join(units, checkpoint_table(_allocate_strata(sources)), "stratum"), seed
    )
    is_sampled = struct("rank", "key") <= col("last_drawn")
    copies = col("whole_copies") + when(is_sampled, 1).otherwise(0)
    return lookup_join(
        ranked, checkpoint_table(_stratum_cutoffs(ranked)), "stratum"
    ).withColumn("copies", when(col("size") > 0, copies).otherwise(0).cast("int"))


def _sampling_units(docs: DataFrame, priority: Column | None) -> DataFrame:
    """Return one narrow row per distinct document, with its stratum (source and length class)."""
    doc_sizes = docs.select(
        document_key("source").alias("key"),
        "source",
        word_count(col("text")).alias("size"),
        (lit(None) if priority is None else priority).cast("double").alias("given"),
    )
    units = doc_sizes.groupBy("key", "source", "size").agg(
        count("*").alias("rows"), F.max(nanvl("given", lit(0.0))).alias("given")
    )
    total_words = col("size") * col("rows")
    length_class = floor(log2(total_words + 0.5) * LENGTH_CLASSES_PER_DOUBLING).alias(
        "length_class"
    )
    return units.select(
        "key",
        struct("source", length_class).alias("stratum"),
        "size",
        "rows",
        total_words.alias("words"),
        greatest(total_words if priority is None else "given", lit(1e-30)).alias(
            "priority"
        ),
    )


def _aggregate_sources(units: DataFrame) -> DataFrame:
    """Return each source's size and its length classes (a few hundred at most), longest first."""
    class_stats = units.groupBy("stratum.source", "stratum.length_class").agg(
        count("*").alias("units"),
        F.sum("words").alias("words"),
        F.sum("priority").alias("total_priority"),
        expr("sum(priority * words) / sum(priority)").alias("words_per_draw"),
    )
    summary = struct(
        "length_class", "units", "words", "total_priority", "words_per_draw"
    )
    return class_stats.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        sort_array(collect_list(summary), asc=False).alias("classes"),
    )


def _with_targets(
    sources: DataFrame, weights: Weights, budget: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target`` word count by weighted water-filling, capped at its capacity.

    Uncapped sources share one level of words per unit of weight. Treating the first k sources to
    saturate as capped gives a lower bound on that level, which is exact for the correct k. The
    unpartitioned windows hold only one row per source.
    """
    weighted = sources.withColumn("weight", _source_weight(weights))
    weight = col("weight")
    capacity = col("source_size") * max_copies
    saturation_order = Window.orderBy(
        try_divide(capacity, weight).asc_nulls_last(), "source"
    )
    preceding_sources = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    all_sources = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(value: Column) -> Column:
        return coalesce(F.sum(value).over(preceding_sources), lit(0))

    remaining_words = F.sum("source_size").over(all_sources) * float(
        budget
    ) - sum_preceding(capacity)
    remaining_weight = F.sum(weight).over(all_sources) - sum_preceding(weight)
    lower_bound = when(weight > 0, try_divide(remaining_words, remaining_weight))
    words_per_weight = coalesce(F.max("bound").over(all_sources), lit(0.0))
    target = least(capacity.cast("double"), weight * words_per_weight)
    return weighted.withColumn("bound", lower_bound).withColumn("target", target)


def _source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        source_index = (
            row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
        )
        return get(
            lit([float(weight) for weight in weights]), source_index % len(weights)
        )
    named_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = map_from_arrays(
        lit(list(named_weights)).cast("array<string>"),
        lit(list(named_weights.values())).cast("array<double>"),
    )
    mapped_weight = coalesce(try_element_at(weight_map, "source"), lit(0.0))
    return when(isnull("source"), float(weights.get(None, 0))).otherwise(mapped_weight)


def _allocate_strata(sources: DataFrame) -> DataFrame:
    """Compute each stratum's sample size, carrying rounding error over to the shorter classes."""
    whole_copies = floor(col("target") / greatest("source_size", lit(1)))

    def make_state(
        remaining_target: Column, unvisited_words: Column, sample_sizes: Column
    ) -> Column:
        return struct(
            remaining_target.alias("owed"),
            unvisited_words.alias("unvisited"),
            sample_sizes.alias("sizes"),
        )

    def allocate_stratum(acc: Column, stratum: Column) -> Column:
        word_quota = acc["owed"] * stratum["words"] / greatest(acc["unvisited"], lit(1))
        desired_size = F.round(
            word_quota / greatest(stratum["words_per_draw"], lit(1))
        ).cast("long")
        sample_size = greatest(lit(0), least(desired_size, stratum["units"]))
        expected_words = when(
            sample_size == stratum["units"], stratum["words"]
        ).otherwise(sample_size * stratum["words_per_draw"])
        return make_state(
            acc["owed"] - expected_words,
            acc["unvisited"] - stratum["words"],
            array_append(acc["sizes"], sample_size),
        )

    remaining_target = col("target") - whole_copies * col("source_size")
    initial_state = make_state(
        remaining_target, col("source_size"), array().cast("array<long>")
    )
    allocated = sources.withColumn(
        "sizes", aggregate("classes", initial_state, allocate_stratum)["sizes"]
    )
    return allocated.select("*", posexplode("classes").alias("index", "own")).select(
        struct("source", "own.length_class").alias("stratum"),
        "source_size",
        "target",
        whole_copies.alias("whole_copies"),
        get("sizes", "index").alias("sample_size"),
        "own.total_priority",
    )


def _with_pareto_rank(units: DataFrame, seed: int) -> DataFrame:
    """Add the Pareto ``rank``: the odds of a uniform random number over the odds of inclusion."""

    def odds(probability: Column) -> Column:
        clamped = greatest(
            least(probability, lit(_MAX_PROBABILITY)), lit(1 - _MAX_PROBABILITY)
        )
        return clamped / (1 - clamped)

    uniform = shiftrightunsigned(xxhash64(lit(seed), "key"), 11) / float(1 << 53)
    inclusion_probability = col("sample_size") * col("priority") / col("total_priority")
    return units.withColumn("rank", odds(uniform) / odds(inclusion_probability))


def _stratum_cutoffs(ranked: DataFrame) -> DataFrame:
    """Return the ``(rank, key)`` of the last sampled unit in each stratum with a non-empty sample."""
    candidates = ranked.filter("sample_size > 0").select(
        "stratum", "rank", "key", col("sample_size").alias("missing")
    )
    for bands_per_unit in RANK_BANDS:
        candidates = checkpoint_table(
            _filter_to_cutoff_band(candidates, bands_per_unit)
        )
    position = row_number().over(Window.partitionBy("stratum").orderBy("rank", "key"))
    cutoffs = candidates.withColumn("place", position).filter("place = missing")
    return cutoffs.select("stratum", struct("rank", "key").alias("last_drawn"))


def _filter_to_cutoff_band(candidates: DataFrame, bands_per_unit: int) -> DataFrame:
    """Keep the rank band containing the cutoff; ``missing`` becomes the number to take from it."""
    banded = candidates.withColumn("band", floor(log("rank") * bands_per_unit))
    band_counts = banded.groupBy("stratum", "missing", "band").agg(
        count("*").alias("units")
    )
    preceding_units = F.sum("units").over(
        Window.partitionBy("stratum").orderBy("band")
    ) - col("units")
    cutoff_bands = band_counts.withColumn(
        "missing", col("missing") - preceding_units
    ).filter("missing BETWEEN 1 AND units")
    return banded.drop("missing").join(cutoff_bands.drop("units"), ["stratum", "band"])
