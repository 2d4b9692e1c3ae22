"""Source mixing to target weights using pivotal sampling (dependent rounding).

Sampling a source at 1.4 times its word count includes each document once, plus a second copy with probability 0.4.
Independent draws would miss the target due to sampling noise. Instead, pairs of documents randomly transfer
probability mass, measured in words, until one of the two is rounded up or down. This preserves both the pair's total
mass and each document's inclusion probability. The undecided document advances to the next pairing in a reduction
tree with bounded fan-in, so even a very large source is distributed across tasks. Only built-in functions
run on the executors.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundstop.errors import InvalidSetting
from groundstop.functions.numbers import total
from groundstop.llm.corpus import KeyedDocuments, store_lookup
from groundstop.operators.joins import Lookup
from groundstop.operators.ranking import with_position
from groundstop.storage import materialize

FAN_IN = 64
_REPEATS_PER_BLOCK = 10_000
_ENTRY_SQL = "struct(key, repeat, size, mass) AS entry"


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    normalised = F.when(
        F.regexp_like(text, F.lit(r"[\t\x0B\f\r]")), F.regexp_replace(text, r"\s", " ")
    )
    normalised = normalised.otherwise(F.replace(text, F.lit("\n"), F.lit(" ")))
    return F.coalesce(
        F.array_size(F.array_remove(F.split(normalised, " "), "")), F.lit(0)
    ).cast("long")


def _stratum(source_col: str) -> Column:
    """Build a null-safe join key that treats null as a separate source and sorts it last."""
    return F.coalesce(
        F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("~")
    ).alias("stratum")


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each source in ``docs`` a ``weight`` by cycling through ``pattern`` in code point order, nulls last."""
    sources, _ = with_position(
        docs.select("source").distinct(), [_stratum("source")], "position"
    )
    weights = F.array(*[F.lit(float(weight)) for weight in pattern])
    return sources.select(
        "source", weights[F.col("position") % len(pattern)].alias("weight")
    )


class SourceMix:
    """Resample ``docs`` (doc_id, text, source) so that the sources match ``weights`` (source, weight).

    A total of ``budget`` times the corpus word count is allocated to sources by weight. Each target is capped at
    ``max_copies`` times the source's word count, and the excess is redistributed to the other sources. Each source
    ends up within half a document of its target.

    Null is treated as a separate source. Sources without a positive weight are excluded, and duplicate weight entries
    are summed. Documents without words are never sampled. Duplicate rows are sampled individually. The result is
    deterministic for the same data and ``seed``, regardless of partitioning.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        budget: float = 1.0,
        max_copies: int = 2,
        seed: int = 0,
        fan_in: int = FAN_IN,
    ):
        if not budget >= 0 or max_copies < 1 or fan_in < 2:
            raise InvalidSetting(
                "A mix needs a budget from 0, max_copies from 1 and a fan-in from 2"
            )
        self._docs = KeyedDocuments.of(docs)
        self._seed = seed
        self._fan_in = fan_in
        units = materialize(self._units(), "sizes")
        sources = _allocate_targets(units, weights, budget, max_copies)
        rate = F.expr("if(size > 0, target / source_size, 0)")
        self._rated = sources.join(units, ["stratum"], ["key", "repeat"]).withColumn(
            "rate", rate
        )
        self._raised = self._round(sources.rows.agg(F.max("documents")).first()[0] or 0)

    def plan(self) -> DataFrame:
        """Return one row per document: doc_id, word counts (size, source_size, target, taken), source and copies."""
        return self._with_copies().selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "source",
            "copies",
        )

    def documents(self, copy_col: str = "copy_no") -> DataFrame:
        """Return the mixed corpus, one row per copy, adding or overwriting ``copy_col`` with a 1-based copy number."""
        copies = store_lookup(
            self._with_copies().where("copies > 0").select("key", "copies")
        )
        mixed = copies.join(self._docs.distinct(), ["key"], []).selectExpr(
            "row", "explode(sequence(1, copies)) AS n"
        )
        return mixed.select(
            F.col("row").withField(copy_col, F.col("n")).alias("row")
        ).select("row.*")

    def _units(self) -> DataFrame:
        """Return one sampling unit per input row, identified by ``key`` and ``repeat``, with its word count."""
        doc_sizes = self._docs.rows.select(
            "key",
            "row.doc_id",
            "row.source",
            _stratum("row.source"),
            word_count("row.text").alias("size"),
        )
        if self._docs.has_unique_ids:
            return doc_sizes.withColumn("repeat", F.lit(0).cast("long"))
        # Number duplicate rows from their count, in blocks so that heavily duplicated keys are spread across tasks.
        starts = F.expr(f"explode(sequence(0L, count - 1, {_REPEATS_PER_BLOCK}))")
        blocks = (
            doc_sizes.groupBy(*doc_sizes.columns)
            .count()
            .withColumn("start", starts)
            .repartition("key", "start")
        )
        repeat_sql = f"explode(sequence(start, least(start + {_REPEATS_PER_BLOCK}, count) - 1)) AS repeat"
        return blocks.selectExpr(*doc_sizes.columns, repeat_sql)

    def _lot(self, salt: str) -> Column:
        """Hash the seed, ``salt`` and sampling unit to a deterministic pseudorandom number in [0, 1)."""
        return (
            F.shiftrightunsigned(
                F.xxhash64(F.lit(f"{salt} {self._seed}"), "key", "repeat"), 11
            )
            / 2.0**53
        )

    def _round(self, max_source_docs: int) -> DataFrame:
        """Return the sampling units (key, repeat) whose fractional copy is rounded up."""
        leaf = F.floor(self._lot("leaf") * F.ceil(F.col("documents") / self._fan_in))
        fractional = self._rated.withColumns(
            {"mass": F.expr("(rate - floor(rate)) * size"), "node": leaf}
        )
        entries = fractional.where("mass > 0")
        rounded_up = []
        level = 0
        while self._fan_in**level < max_source_docs:
            entry = F.struct(
                self._lot(f"turn {level}"),
                self._lot(f"draw {level}").alias("draw"),
                F.expr(_ENTRY_SQL),
            )
            nodes = entries.groupBy("stratum", "node").agg(
                F.array_sort(F.collect_list(entry)).alias("queue")
            )
            nodes = materialize(
                nodes.select(
                    "stratum",
                    "node",
                    _run_pivotal_sampling(F.col("queue")).alias("outcome"),
                ),
                "nodes",
            )
            rounded_up.append(
                nodes.selectExpr("inline(outcome.raised)").select("key", "repeat")
            )
            entries = nodes.selectExpr(
                "stratum", f"node DIV {self._fan_in} AS node", "outcome.undecided.*"
            )
            level += 1
        return reduce(
            DataFrame.union,
            rounded_up,
            entries.where("2 * mass > size").select("key", "repeat"),
        )

    def _with_copies(self) -> DataFrame:
        joined = self._rated.join(
            self._raised.withColumn("extra", F.lit(1)), ["key", "repeat"], "left"
        )
        return joined.withColumn(
            "copies", F.expr("cast(floor(rate) AS int) + coalesce(extra, 0)")
        )


def _run_pivotal_sampling(queue: Column) -> Column:
    """Round a node's entries pairwise, returning the ``undecided`` entry and those rounded up (``raised``)."""

    def pivot_step(state: Column, item: Column) -> Column:
        pivot, other = state["undecided"], item["entry"]
        pair_mass = pivot["mass"] + other["mass"]
        max_mass = F.least(pivot["size"], pair_mass)
        min_mass = F.greatest(F.lit(0.0), pair_mass - other["size"])
        pivot_gains_mass = (
            item["draw"] * (max_mass - min_mass) < pivot["mass"] - min_mass
        )

        def transfer_mass(dst: Column, src: Column) -> Column:
            rounded_up = make_state(
                src.withField("mass", pair_mass - dst["size"]),
                F.array_append(state["raised"], dst),
            )
            rounded_down = make_state(dst.withField("mass", pair_mass), state["raised"])
            return F.when(pair_mass >= dst["size"], rounded_up).otherwise(rounded_down)

        return F.when(pivot_gains_mass, transfer_mass(pivot, other)).otherwise(
            transfer_mass(other, pivot)
        )

    def make_state(undecided: Column, selected: Column) -> Column:
        return F.struct(undecided.alias("undecided"), selected.alias("raised"))

    initial_state = make_state(queue[0]["entry"], F.slice(queue["entry"], 1, 0))
    return F.aggregate(F.slice(queue, 2, F.size(queue)), initial_state, pivot_step)


def _allocate_targets(
    units: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> Lookup:
    """Compute documents, source_size and target for each stratum by water-filling.

    All uncapped sources get the same number of words per unit of weight. This level is raised until no more
    sources reach their cap; each iteration collects only three sums to the driver.
    """
    by_stratum = weights.where("weight > 0 AND NOT isnan(weight)").groupBy(
        _stratum("source")
    )
    sizes = units.groupBy("stratum").agg(
        F.count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    joined = sizes.join(
        by_stratum.agg(F.sum(F.col("weight").cast("double")).alias("weight")),
        "stratum",
        "left",
    )
    sources = materialize(joined.fillna(0.0, "weight"), "sources")

    cap = F.col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = (F.col("weight") > 0) & (F.col("weight") * level >= cap)
        n_words, capped_words, uncapped_weight = sources.agg(
            total("source_size"),
            total(F.when(is_capped, cap)),
            total(F.when(~is_capped, F.col("weight"))),
        ).first()
        # Floating-point sums vary in their last digits with row order, so round to keep the mix deterministic.
        next_level = (
            float(f"{(budget * n_words - capped_words) / uncapped_weight:.13g}")
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return store_lookup(
                sources.withColumn(
                    "target", F.least(F.col("weight") * level, cap)
                ).drop("weight")
            )
        level = next_level
