"""Weighted source mixing by pivotal sampling (dependent rounding), using only built-in functions.

To upsample a source by 1.3, each document gets one copy plus another with probability 0.3.
Independent sampling would miss the target by about the square root of the source's size. Instead,
documents are paired, and expected words are randomly transferred between them until one inclusion
probability is 0 or 1, which preserves both expectations and their sum. The undecided document is
paired again, first within a small group and then up a tree of groups, until one per source remains.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallywake.llm.corpus import (
    WORD_PATTERN,
    deduplicate_by_doc_id,
    temp_column_name,
    text_or_empty,
)
from tallywake.llm.groups import group_key, join_groups
from tallywake.llm.tables import DOCUMENTS
from tallywake.operators.running import with_running_aggregates
from tallywake.sources.files import materialize

Weights = Sequence[float] | Mapping[str | None, float]

DEFAULT_WEIGHTS = (5, 2, 1)
DEFAULT_BUDGET = 1.5
MAX_EPOCHS = 2
FAN_IN = 256


def plan_mix(
    docs: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    budget: float = DEFAULT_BUDGET,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many copies of each document in ``docs(doc_id, source, text)`` to sample.

    Returns ``doc_id, size, source_size, target, taken, copies``, with sizes in words. A total of
    ``budget`` times the corpus size is allocated to sources by weight. Each source is capped at
    ``max_epochs`` times its size and the excess is redistributed. ``weights`` is either a mapping
    from source to weight (0 if missing) or a sequence assigned round-robin to the sources in code
    point order, null last.

    A source's total ``taken`` differs from its ``target`` by at most half its largest document. The
    result is deterministic for a given seed and input, regardless of row order or partitioning.
    Null is treated as its own source. Texts with no words, including nulls, get zero copies. Rows
    with a null id are dropped, rows are deduplicated by id, and other columns are ignored.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    sizes = deduplicate_by_doc_id(docs.select("doc_id", "source", "text")).select(
        "doc_id",
        "source",
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
    )
    sizes = materialize(sizes, "mix-sizes")
    targets = materialize(
        _compute_source_targets(sizes, weights, budget, max_epochs), "mix-targets"
    )

    epochs = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    doc_rates = join_groups(
        sizes.withColumn("key", group_key("source")), targets, "key", "n_docs"
    )
    doc_rates = doc_rates.withColumns(
        {"whole": floor(epochs), "chance": epochs - floor(epochs)}
    )
    max_source_docs = targets.agg(F.max("n_docs")).first()[0] or 0
    round_up_ids = _select_ids_to_round_up(
        doc_rates.filter(col("chance") > 0), max_source_docs, seed, fan_in
    )

    copies = col("whole") + coalesce("extra", lit(0))
    return doc_rates.join(
        round_up_ids.withColumn("extra", lit(1)), "doc_id", "left"
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.cast("int").alias("copies"),
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """Repeat each document, with all its columns, as many times as ``plan_mix`` specifies."""
    docs = deduplicate_by_doc_id(docs)
    copies_col = temp_column_name()
    plan = plan_mix(docs, **options).filter(col("copies") > 0)
    sampled = docs.join(
        plan.select("doc_id", col("copies").alias(copies_col)), "doc_id"
    )
    return sampled.withColumn(copies_col, explode(sequence(lit(1), copies_col))).drop(
        copies_col
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix 1.5 times the corpus size."""
    return plan_mix(DOCUMENTS.read(spark, data_dir))


def _compute_source_targets(
    sizes: DataFrame, weights: Weights, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: each source gets ``min(cap, level * weight)``.

    Sources reach their caps in order of ``cap / weight``. Assuming that only those before a given
    source are capped gives a lower bound on the level, so the largest such estimate is exact.
    """
    sources = sizes.groupBy("source").agg(
        count("*").alias("n_docs"), F.sum("size").alias("source_size")
    )
    sources = materialize(sources.withColumn("corpus", lit(0)), "mix-sources")
    n_sources, total_size = sources.agg(count("*"), F.sum("source_size")).first()
    sources = _with_weights(sources, n_sources, weights)
    total_weight = sources.agg(F.sum("weight")).first()[0]

    cap = (max_epochs * col("source_size")).cast("double")
    weight = col("weight")
    active_sources = sources.filter(weight > 0).withColumns(
        {"cap": cap, "full_at": cap / weight}
    )
    prefix_sums = with_running_aggregates(
        active_sources,
        ["corpus"],
        ["full_at", "source"],
        {"cap": F.sum, "weight": F.sum},
        inclusive=False,
        n_rows=n_sources,
    ).fillna(0.0, ["cap", "weight"])
    estimate = (budget * (total_size or 0) - col("cap")) / (lit(total_weight) - weight)
    level = prefix_sums.agg(F.max(estimate)).first()[0] or 0.0
    target = least(cap, level * weight).alias("target")
    return sources.select(
        group_key("source").alias("key"), "n_docs", "source_size", target
    )


def _with_weights(sources: DataFrame, n_sources: int, weights: Weights) -> DataFrame:
    values = [
        float(w)
        for w in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("give at least one weight and no negative one")
    if isinstance(weights, Mapping):
        weight_cases = (
            when(col("source").eqNullSafe(s), w) for s, w in zip(weights, values)
        )
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    numbered = with_running_aggregates(
        sources.withColumns({"is_null": col("source").isNull(), "place": lit(1)}),
        ["corpus"],
        ["is_null", "source"],
        {"place": F.sum},
        n_rows=n_sources,
    )
    weight_index = ((col("place") - 1) % len(values)).cast("int")
    return numbered.withColumn("weight", get(lit(values), weight_index))


def _select_ids_to_round_up(
    doc_rates: DataFrame, max_source_docs: int, seed: int, fan_in: int
) -> DataFrame:
    """Sample ids for an extra copy by tree reduction, with about ``fan_in`` candidates per node."""
    leaf = pmod(xxhash64(lit(seed), "doc_id"), ceil(col("n_docs") / fan_in))
    candidate = struct(
        "size",
        col("doc_id").cast("long").alias("doc_id"),
        (col("chance") * col("size")).alias("words"),
    )
    undecided = doc_rates.select("key", leaf.alias("node"), candidate.alias("open"))
    selected_dfs, subtree_size = [], 1
    while subtree_size < max_source_docs:
        # Process large documents first so that the one left undecided tends to be small.
        candidates = sort_array(collect_list("open"), asc=False).alias("field")
        nodes = undecided.groupBy("key", "node").agg(candidates)
        results = nodes.select(
            "key",
            "node",
            _pivotal_sample(col("field"), seed, subtree_size).alias("end"),
        )
        results = materialize(results, "mix-duels")
        selected_dfs.append(results.select(explode("end.won").alias("doc_id")))
        undecided = results.select(
            "key", expr(f"node div {fan_in}").alias("node"), "end.open"
        )
        subtree_size *= fan_in
    # The last candidate in each source cannot be paired, so round its probability to the nearest integer.
    root_selected = undecided.filter(2 * col("open.words") >= col("open.size")).select(
        "open.doc_id"
    )
    return reduce(DataFrame.union, selected_dfs, root_selected)


def _pivotal_sample(candidates: Column, seed: int, level_salt: int) -> Column:
    """Return ``(open, won)``: the remaining undecided candidate and the ids rounded up."""

    def pivot_step(acc: Column, candidate: Column) -> Column:
        pivot = acc["open"]
        max_gain = least(pivot["size"] - pivot["words"], candidate["words"])
        max_loss = least(pivot["words"], candidate["size"] - candidate["words"])
        uniform_draw = (
            xxhash64(lit(seed), lit(level_salt), candidate["doc_id"]) / 2.0**64 + 0.5
        )

        def transfer(recipient: Column, donor: Column) -> Column:
            total_words = recipient["words"] + donor["words"]
            recipient_selected = struct(
                donor.withField("words", total_words - recipient["size"]).alias("open"),
                concat(acc["won"], array(recipient["doc_id"])).alias("won"),
            )
            donor_rejected = acc.withField(
                "open", recipient.withField("words", total_words)
            )
            return when(total_words >= recipient["size"], recipient_selected).otherwise(
                donor_rejected
            )

        pivot_is_recipient = uniform_draw * (max_gain + max_loss) < max_loss
        return when(pivot_is_recipient, transfer(pivot, candidate)).otherwise(
            transfer(candidate, pivot)
        )

    initial_state = struct(
        candidates[0].alias("open"), array().cast("array<bigint>").alias("won")
    )
    return aggregate(
        F.slice(candidates, 2, size(candidates)), initial_state, pivot_step
    )
