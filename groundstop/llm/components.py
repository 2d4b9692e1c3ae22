"""Connected components of a graph, computed by hooking and contraction."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from groundstop.llm.corpus import store_lookup
from groundstop.operators.joins import Lookup


class ConnectedComponents:
    """Connected components, updated as edges are added. Each is identified by its root, the smallest node.

    In each iteration, every root with a smaller neighbour hooks onto the smallest one, and intra-component edges are
    dropped. The number of components that still have edges halves within two iterations. Each iteration is
    materialized to shared storage, and the joins salt skewed roots that have very many members or edges.
    """

    def __init__(self):
        self._roots: Lookup | None = None

    def label(
        self, df: DataFrame, node_col: str, output_col: str, id_cols: list[str]
    ) -> DataFrame:
        """Set ``output_col`` to the root of each row's ``node_col``. ``id_cols`` are used to salt skewed nodes."""
        if self._roots is None:
            return df.withColumn(output_col, F.col(node_col))
        joined_df = self._roots.renamed(node_col, "_root").join(
            df, [node_col], id_cols, "left"
        )
        return joined_df.withColumn(output_col, F.coalesce("_root", node_col)).drop(
            "_root"
        )

    def add(self, edges_df: DataFrame) -> None:
        """Merge the components of nodes ``a`` and ``b`` for each edge in the materialized ``edges_df``."""
        while (cross_edges := self._between_groups(edges_df)).count:
            edges_df = cross_edges.rows
            parents_df = edges_df.groupBy("b").agg(F.min("a")).toDF("node", "root")
            self._roots = _compress_paths(
                store_lookup(
                    parents_df
                    if self._roots is None
                    else parents_df.union(self._roots.rows)
                )
            )

    def _between_groups(self, edges_df: DataFrame) -> Lookup:
        root_edges_df = self.label(
            self.label(edges_df.select("a", "b"), "a", "a", ["b"]), "b", "b", ["a"]
        ).where("a != b")
        return store_lookup(
            root_edges_df.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        )


def _compress_paths(forest: Lookup) -> Lookup:
    """Point every node directly at its root by pointer jumping. Each pass halves the length of all paths."""
    while True:
        observation = Observation()
        grandparents_df = forest.renamed("root", "above").join(
            forest.rows, ["root"], ["node"], "left"
        )
        observed_df = grandparents_df.observe(
            observation, F.count("above").alias("moved")
        )
        forest = store_lookup(
            observed_df.selectExpr("node", "coalesce(above, root) AS root")
        )
        if not observation.get["moved"]:
            return forest
