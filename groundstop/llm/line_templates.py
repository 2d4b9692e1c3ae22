"""Boilerplate line removal using log-parser-style template mining with a fixed-depth parse tree.

Each line is routed to a leaf by its token count and then by its leading tokens. Within a leaf, a token is constant
if it appears at the same position in a fixed number of lines, regardless of leaf size. A line's most frequent
constants form its templates, and a template that recurs in enough documents is boilerplate. The tree is implemented
as grouping keys, so it is independent of line order. Long passages of whole lines are also removed if they appear
verbatim in at least two distinct texts. Only built-in functions run on the executors.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundstop.errors import InvalidSetting
from groundstop.llm.components import ConnectedComponents
from groundstop.llm.corpus import KeyedDocuments, doc_id_sort_key, store_lookup
from groundstop.llm.near_copies import NearDuplicates
from groundstop.operators.joins import Lookup
from groundstop.storage import materialize

WILDCARD = "<*>"

# Mask numbers, dates, IDs and addresses up front: any token containing a digit, an at sign or a slash.
# Most lines have none of these and no whitespace other than spaces, so they skip the expensive regex replacement.
_TOKENS_SQL = rf"""
    array_remove(split(if(
        line RLIKE r'[0-9@/\t\x0B\f\r]',
        regexp_replace(regexp_replace(line, r'(?<!\S)[^\s0-9@/]*+\S++', '{WILDCARD}'), r'[\t\x0B\f\r]', ' '),
        line), ' '), '')"""
_LINE_HASH_SQL = rf"xxhash64(if(array_contains(tokens, '{WILDCARD}'), array_remove(split(line, r'\s'), ''), tokens))"
_LINE_COLUMNS = ("key", "doc_id", "text_id", "line_no", "words")


@dataclass(frozen=True)
class TreeSettings:
    """Settings for template extraction and recurring line detection.

    The first ``depth`` tokens select the leaf. A token is constant if it occurs in at least ``min_docs`` of the leaf's
    lines. A template is the smallest set of a line's constants, most frequent first, that covers a ``similarity``
    fraction of its tokens and includes ``min_constants`` words. Because a variable field may contain a common word,
    leave-one-out variants of each template are also generated.
    A line is recurring if it or one of its templates appears in at least ``min_docs`` distinct texts, or if it is part
    of a passage of more than ``passage_words`` words that appears verbatim in two distinct texts, ignoring blank lines.
    """

    depth: int = 2
    similarity: float = 0.6
    min_constants: int = 4
    min_docs: int = 5
    passage_words: int = 50

    def __post_init__(self):
        if self.depth < 0 or self.min_docs < 2 or not 0 < self.similarity <= 1:
            raise InvalidSetting(
                f"Need a depth from 0, min_docs from 2 and a similarity in (0, 1], not {self}"
            )
        if self.passage_words < 0:
            raise InvalidSetting(f"Need passage_words from 0, not {self.passage_words}")


DEFAULT_TREE = TreeSettings()


def _count_document_frequency(df: DataFrame, *keys: str) -> DataFrame:
    """Count the distinct texts and find the ``first`` document for each value of ``keys``."""
    first_doc = F.min(
        doc_id_sort_key("doc_id", "key").withField("text_id", F.col("text_id"))
    )
    return df.groupBy(*keys).agg(
        F.count_distinct("text_id").alias("n_docs"), first_doc.alias("first")
    )


class LineTemplates:
    """Mine line templates from ``docs`` (doc_id, text) to detect and remove boilerplate.

    Lines are split on line feeds and tokens on ASCII whitespace. Blank lines are never dropped, and lines with only
    variable tokens, such as rows of numbers, require an exact match. Identical texts and duplicate rows count once,
    so duplicating a document does not turn its lines into boilerplate.
    """

    def __init__(self, docs: DataFrame, settings: TreeSettings = DEFAULT_TREE):
        self._docs = KeyedDocuments.of(docs)
        self._settings = settings
        lines = materialize(self._parsed().drop("tokens"), "lines")
        templated_lines = self._generalised(lines).join(
            lines, ["shape"], ["key", "line_no"], "left"
        )
        template_exprs = (
            "coalesce(template, shape) AS template",
            "template IS NOT NULL AS recurs",
        )
        self._lines = materialize(
            templated_lines.selectExpr(*_LINE_COLUMNS, *template_exprs),
            "line-templates",
        )
        doc_freq = _count_document_frequency(self._lines, "template", "recurs")
        self._recurring = store_lookup(
            doc_freq.where(f"recurs OR n_docs >= {settings.min_docs}").drop("recurs")
        )
        self._passages = self._shared_passages(lines)

    def recurring_lines(self) -> DataFrame:
        """Return recurring lines: doc_id, 0-based line_no, most frequent template or passage hash, and its n_docs."""
        most_frequent = F.max(F.struct("n_docs", "template")).alias("commonest")
        top_templates = (
            self._with_recurring().groupBy("key", "line_no").agg(most_frequent)
        )
        lines = self._lines.join(top_templates, ["key", "line_no"])
        return lines.select(
            "doc_id", "line_no", "commonest.template", "commonest.n_docs"
        )

    def report(self, keep_first: bool = False) -> DataFrame:
        """Return one row per document: doc_id, ``text`` without recurring lines, the original n_lines, and n_dropped.

        With ``keep_first``, each template and passage is retained in the lowest-ID document that contains it, and in
        that document's exact duplicates. A null text stays null and has zero lines.
        """
        return _remove_lines(self._docs.rows, self._unwanted(keep_first)).selectExpr(
            "row.doc_id",
            "text",
            r"cast(coalesce(array_size(split(row.text, '\n')), 0) AS long) AS n_lines",
            "cast(coalesce(array_size(dropped), 0) AS long) AS n_dropped",
        )

    def cleaned(
        self, keep_first: bool = False, spare: NearDuplicates | None = None
    ) -> DataFrame:
        """Return the input rows with ``text`` cleaned as in ``report``, dropping rows that lost all their words.

        Pass ``spare`` together with ``keep_first`` when a Jaccard join runs downstream. Near-duplicates then retain
        their own cluster's lines, so the join removes them entirely instead of letting their edited lines through.
        """
        if spare and not keep_first:
            raise InvalidSetting(
                "Near copies can be spared only together with keep_first"
            )
        lines = self._unwanted(keep_first)
        if spare:
            lines = self._sparing(
                materialize(lines.select(*_LINE_COLUMNS, "first"), "unwanted"), spare
            )
        remaining = _remove_lines(self._docs.rows, lines).where(
            r"dropped IS NULL OR text RLIKE r'\S'"
        )
        return remaining.select(
            F.col("row").withField("text", F.col("text")).alias("row")
        ).select("row.*")

    def _parsed(self) -> DataFrame:
        """Parse each non-blank line into its position, ``tokens``, ``leaf``, and ``shape`` and ``wording`` hashes."""
        lines = self._docs.rows.selectExpr(
            "key",
            "row.doc_id",
            "xxhash64(row.text) AS text_id",
            r"split(row.text, '\n') AS lines",
        ).selectExpr("key", "doc_id", "text_id", "posexplode(lines) AS (line_no, line)")
        # Explode a single-element array to evaluate the tokens once, so the filter and hashes do not recompute them.
        return (
            lines.withColumn("tokens", F.explode(F.array(F.expr(_TOKENS_SQL))))
            .where("size(tokens) > 0")
            .selectExpr(
                *lines.drop("line").columns,
                "tokens",
                "size(tokens) AS words",
                f"{_LINE_HASH_SQL} AS wording",
                f"xxhash64(size(tokens), slice(tokens, 1, {self._settings.depth})) AS leaf",
                f"if(exists(tokens, token -> token != '{WILDCARD}'), xxhash64(tokens), xxhash64(line)) AS shape",
            )
        )

    def _generalised(self, lines: DataFrame) -> Lookup:
        """Map each ``shape`` to a recurring ``template``, if it has one with variable fields beyond the masked tokens.

        Only leaves with enough texts and multiple shapes can yield such templates, so only their tokens are shuffled.
        """
        settings = self._settings
        counts = materialize(
            lines.groupBy("leaf", "shape").agg(
                F.count_distinct("text_id").alias("uses")
            ),
            "shapes",
        )
        leaves = counts.groupBy("leaf").agg(
            F.sum("uses").alias("leaf_uses"), F.count("*").alias("shapes")
        )
        eligible_leaves = store_lookup(
            leaves.where(f"shapes > 1 AND leaf_uses >= {settings.min_docs}").select(
                "leaf"
            )
        )
        candidates = store_lookup(eligible_leaves.join(counts, ["leaf"], ["shape"]))
        masked = self._parsed().selectExpr(
            "shape", "array_join(tokens, ' ') AS spelling"
        )
        # Deduplicate lines before any shuffle; a broadcast join filters out non-candidates before even that step.
        masked = candidates.join(
            masked if candidates.is_small else masked.distinct(), ["shape"], []
        ).distinct()
        shapes = (
            materialize(masked, "spellings")
            .withColumn("tokens", F.split("spelling", " "))
            .drop("spelling")
        )

        # At most min_docs texts per shape are needed to tell whether a template appears in min_docs texts.
        by_shape = store_lookup(self._templates(shapes))
        shape_texts = (
            eligible_leaves.join(lines, ["leaf"], ["key", "line_no"])
            .select("shape", "text_id")
            .distinct()
        )
        row_number = F.row_number().over(Window.partitionBy("shape").orderBy("text_id"))
        shape_texts = shape_texts.withColumn("number", row_number).where(
            f"number <= {settings.min_docs}"
        )
        templates = by_shape.rows.select(
            "shape", F.explode("templates").alias("template")
        )
        matches = by_shape.join(shape_texts, ["shape"], []).select(
            "text_id", F.explode("templates").alias("template")
        )
        support = matches.groupBy("template").agg(
            F.count_distinct("text_id").alias("texts")
        )
        return store_lookup(
            store_lookup(support.where(f"texts >= {settings.min_docs}"))
            .join(templates, ["template"], ["shape"])
            .groupBy("shape")
            .agg(F.max(F.struct("texts", "template"))["template"].alias("template"))
        )

    def _templates(self, shapes: DataFrame) -> DataFrame:
        """Compute the hashes of the candidate ``templates`` for each ``shape`` with enough constants."""
        settings = self._settings
        fields = shapes.selectExpr(
            "leaf",
            "shape",
            "uses",
            "size(tokens) AS length",
            "posexplode(tokens) AS (place, token)",
        ).selectExpr(
            *("shape", "uses", "length", "place"),
            "xxhash64(leaf, place, token) AS field",
            f"token != '{WILDCARD}' AS is_word",
        )
        counts = fields.groupBy("field").agg(F.sum("uses").alias("count"))
        ranked = (
            store_lookup(counts.where(f"count >= {settings.min_docs}"))
            .join(fields, ["field"], ["shape"])
            .groupBy(
                "shape",
                F.expr(f"int(ceil({settings.similarity} * length))").alias("least"),
            )
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(-count AS rank, place, field, is_word)))"
                ).alias("ranked")
            )
            .where("size(ranked) >= least")
        )

        def prefix_length_sql(n_words: int) -> str:
            """Build SQL for how many ranked constants cover ``n_words`` words, or their count + 1 if too few exist."""
            return (
                f"coalesce(get(word_ends, {n_words - 1}), size(ranked) + 1)"
                if n_words > 0
                else "0"
            )

        def hash_sql(size: str) -> str:
            return f"aggregate(slice(ranked.field, 1, {size}), 0L, (hash, field) -> hash ^ field)"

        # Combine field hashes with XOR so that one can be removed without rehashing the others.
        sizes = {
            "whole": f"greatest(least, {prefix_length_sql(settings.min_constants)})",
            "less_word": f"greatest(least + 1, {prefix_length_sql(settings.min_constants + 1)})",
            "less_mask": f"greatest(least + 1, {prefix_length_sql(settings.min_constants)})",
        }
        hashes = ", ".join(
            f"if({n} <= size(ranked), {hash_sql(n)}, NULL) AS {name}"
            for name, n in sizes.items()
        )
        word_ends = "array_compact(transform(ranked, (one, at) -> if(one.is_word, at + 1, NULL)))"
        leave_one_out = "transform(slice(ranked, 1, size), one -> if(one.is_word, less_word, less_mask) ^ one.field)"
        return (
            ranked.withColumn("word_ends", F.explode(F.array(F.expr(word_ends))))
            .selectExpr(
                "shape",
                "ranked",
                f"inline(array(struct({sizes['whole']} AS size, {hashes})))",
            )
            .where("whole IS NOT NULL")
            .selectExpr(
                "shape",
                f"array_compact(array_append({leave_one_out}, whole)) AS templates",
            )
        )

    def _shared_passages(self, lines: DataFrame) -> DataFrame:
        """Return the lines of long passages shared by distinct texts, with the passage hash as their ``template``.

        Only the shortest qualifying passages starting or ending at each line are compared, as they cover longer ones.
        """
        limit = self._settings.passage_words
        doc_window = Window.partitionBy("key")
        lines = lines.select(*_LINE_COLUMNS, "wording")
        if not self._docs.has_unique_ids:
            lines = lines.distinct()
        with_offsets = lines.withColumn(
            "stop", F.sum("words").over(doc_window.orderBy("line_no"))
        )
        frames = doc_window.orderBy("start").rangeBetween(0, limit), doc_window.orderBy(
            "stop"
        ).rangeBetween(-limit, 0)
        frame_lines = [
            F.collect_list(F.struct("line_no", "words", "wording")).over(frame)
            for frame in frames
        ]
        passages = materialize(
            with_offsets.withColumn("start", F.expr("stop - words"))
            .withColumn("around", F.array(*frame_lines))
            .withColumn("run", F.explode(F.array_distinct("around")))
            .where(
                f"aggregate(run.words, 0, (total, words) -> total + words) > {limit}"
            )
            .selectExpr(
                "key",
                "doc_id",
                "text_id",
                "xxhash64(run.wording) AS template",
                "run.line_no",
                "run.words",
            ),
            "runs",
        )
        flagged = passages.groupBy("template").agg(
            F.expr("min(text_id) != max(text_id)").alias("is_shared")
        )
        shared = store_lookup(flagged.where("is_shared").select("template")).join(
            passages, ["template"], ["key"]
        )
        counted = store_lookup(_count_document_frequency(shared, "template")).join(
            passages, ["template"], ["key"]
        )
        return counted.select(
            *counted.drop("line_no", "words").columns,
            F.inline(F.arrays_zip("line_no", "words")),
        )

    def _with_recurring(self) -> DataFrame:
        """Return each recurring line once for its template and once per shared passage that contains it."""
        lines = self._recurring.join(
            self._lines.drop("recurs"), ["template"], ["key", "line_no"]
        )
        return lines.unionByName(self._passages)

    def _unwanted(self, keep_first: bool) -> DataFrame:
        lines = self._with_recurring()
        return lines.where("text_id != first.text_id") if keep_first else lines

    def _sparing(self, lines: DataFrame, matcher: NearDuplicates) -> DataFrame:
        """Filter ``lines`` to those first seen before the earliest document in their own near-duplicate cluster.

        Each text is compared with every text where one of its lines first appeared, and with the text that repeats
        the most of that source, which connects the variants of a later original. Removing lines can break a link, so
        links are rechecked on the cleaned texts until stable: a document is exempt only if the join will remove it.
        """
        deduped = lines.groupBy("text_id", "first", "line_no", "words").agg(
            F.min(doc_id_sort_key("doc_id", "key")).alias("own")
        )
        overlaps = deduped.groupBy("text_id", "first").agg(
            F.min("own").alias("own"), F.sum("words").alias("words")
        )
        overlaps = materialize(overlaps, "borrowed")
        sources = overlaps.select("first.text_id", F.col("first").dropFields("text_id"))
        members = (
            overlaps.select("text_id", "own")
            .union(sources)
            .distinct()
            .withColumn("key", F.col("own.key"))
        )
        direct_pairs = overlaps.selectExpr("own.key AS a", "first.key AS b", "words")
        hubs = store_lookup(
            direct_pairs.groupBy("b").agg(
                F.max(F.struct("words", "a"))["a"].alias("hub")
            )
        )
        pairs = hubs.join(direct_pairs, ["b"], ["a"]).selectExpr(
            "a", "explode(array(b, hub)) AS b"
        )
        pairs = pairs.where("a != b").distinct()

        def get_pair_docs(pairs: DataFrame) -> DataFrame:
            keys = store_lookup(
                pairs.selectExpr("explode(array(a, b)) AS key").distinct()
            )
            return replace(
                self._docs, rows=keys.join(self._docs.rows, ["key"], [])
            ).distinct()

        links = matcher.links(pairs, get_pair_docs(pairs).select("key", "row.text"))
        linked_docs = materialize(
            get_pair_docs(links.rows).select("key", F.struct("row.text").alias("row")),
            "linked",
        )
        while links.count:
            components = ConnectedComponents()
            components.add(links.rows)
            clustered = components.label(members, "key", "root", [])
            first_docs = store_lookup(
                clustered.groupBy("root").agg(F.min("own").alias("start"))
            )
            first_docs = store_lookup(
                first_docs.join(clustered, ["root"], ["key"]).select("text_id", "start")
            )
            lines_to_drop = first_docs.join(lines, ["text_id"], ["key", "line_no"])
            lines_to_drop = lines_to_drop.where(
                F.col("first").dropFields("text_id") < F.col("start")
            )
            verified_links = matcher.links(
                links.rows, _remove_lines(linked_docs, lines_to_drop)
            )
            if verified_links.count == links.count:
                return lines_to_drop
            links = verified_links
        return lines


def _remove_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each ``row`` with its sorted ``dropped`` line numbers (null if none) and the remaining ``text``."""
    dropped = store_lookup(
        lines.groupBy("key").agg(
            F.sort_array(F.collect_set("line_no")).alias("dropped")
        )
    )
    remaining_sql = r"""transform(array(split(row.text, '\n')), lines -> array_join(
        transform(array_except(sequence(0, size(lines) - 1), dropped), line_no -> lines[line_no]), '\n'))[0]"""
    joined = dropped.join(docs, ["key"], [], "left")
    return joined.withColumn(
        "text",
        F.explode(F.array(F.expr(f"if(dropped IS NULL, row.text, {remaining_sql})"))),
    )
