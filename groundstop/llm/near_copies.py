"""Verification of candidate text pairs with the Jaccard join's similarity metric, using only built-in functions."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundstop.errors import InvalidSetting
from groundstop.llm.corpus import store_lookup
from groundstop.operators.joins import Lookup
from groundstop.storage import materialize, scratch_scope


@dataclass(frozen=True)
class NearDuplicates:
    """Match texts whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``."""

    threshold: float = 0.75
    width: int = 5

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise InvalidSetting(
                f"Need a threshold in (0, 1] and a width of 1 or more, not {self}"
            )

    def links(self, pairs: DataFrame, texts: DataFrame) -> Lookup:
        """Return a materialized lookup of the key ``pairs`` (a, b) whose ``texts`` (key, text) are near-duplicates.

        The same ``b`` may appear in many pairs. Shingles use more storage than the texts, so they are deleted as soon
        as the links are materialized.
        """
        with scratch_scope(pairs.sparkSession) as keep:
            links = self._compared(pairs, texts)
            keep(links.rows)
        return links

    def _compared(self, pairs: DataFrame, texts: DataFrame) -> Lookup:
        normalised = F.translate(
            "text", ascii_uppercase + "\t\n\v\f\r", ascii_lowercase + " " * 5
        )
        words = F.array_remove(F.split(normalised, " "), "")
        ngram_sql = ", ".join(
            f"get(words, at + {offset})" for offset in range(self.width)
        )
        shingles_sql = f"transform(sequence(0, greatest(size(words) - {self.width}, 0)), at -> xxhash64({ngram_sql}))"
        shingles = materialize(
            texts.select(
                "key",
                F.explode(
                    F.array(F.transform(words, lambda word: F.xxhash64(word)))
                ).alias("words"),
            )
            .where("size(words) > 0")
            .selectExpr(
                "key", f"explode(array(array_distinct({shingles_sql}))) AS shingles"
            )
            .withColumn("size", F.size("shingles")),
            "pair-shingles",
        )
        sizes = store_lookup(shingles.select("key", "size"))
        sized = sizes.renamed("b", "size_b").join(
            sizes.renamed("a", "size_a").join(pairs, ["a"], []), ["b"], ["a"]
        )
        candidates = store_lookup(
            sized.where(
                f"least(size_a, size_b) >= {self.threshold} * greatest(size_a, size_b)"
            )
        )
        b_keys = store_lookup(candidates.rows.select("b").distinct())
        b_shingles = store_lookup(
            b_keys.join(
                shingles.selectExpr("key AS b", "shingles AS others"), ["b"], []
            )
        )
        joined = b_shingles.join(
            candidates.join(shingles.selectExpr("key AS a", "shingles"), ["a"], []),
            ["b"],
            ["a"],
        )
        overlap_sql = "size(array_intersect(shingles, others))"
        matches = joined.where(
            f"{overlap_sql} * (1 + {self.threshold}) >= {self.threshold} * (size_a + size_b)"
        )
        return store_lookup(matches.select("a", "b"))
