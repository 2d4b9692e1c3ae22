"""Tests for line template mining, using handwritten cases and a reference parse tree in plain Python."""

import re
from collections import Counter, defaultdict
from random import Random

import pytest

from groundstop.llm.line_templates import WILDCARD, LineTemplates, TreeSettings
from tests.llm import texts
from tests.support import assert_rows_equal, get_physical_plan

# Placeholder names for the variable field of a synthetic byline.
NAMES = ["Ana", "Bo", "Cy", "Dee", "Eli", "Flo"]


def make_byline(n: int) -> str:
    return f"Posted by {NAMES[n]} on 2020-01-0{n + 1} in the news section"


def recurring_lines(docs: list[str | None], settings: TreeSettings) -> list[tuple]:
    def mask_line(line: str) -> tuple:
        tokens = tuple(
            WILDCARD if re.search("[0-9@/]", token) else token
            for token in texts.split(line)
        )
        return tokens, None if set(tokens) - {WILDCARD} else line

    lines = [
        (n, line_no, mask_line(line))
        for n, text in enumerate(docs)
        for line_no, line in enumerate((text or "").split("\n"))
    ]
    lines = [line for line in lines if line[2][0]]
    field_counts = Counter()
    for _, (tokens, _) in {(docs[n], pattern) for n, _, pattern in lines}:
        field_counts.update(
            (len(tokens), tokens[: settings.depth], field)
            for field in enumerate(tokens)
        )

    def get_templates(pattern: tuple) -> set[tuple]:
        leaf = (len(pattern[0]), pattern[0][: settings.depth])
        candidates = {pattern}
        constants = [
            field
            for field in enumerate(pattern[0])
            if field_counts[*leaf, field] >= settings.min_docs
        ]
        constants.sort(key=lambda field: -field_counts[*leaf, field])
        for excluded in [None, *constants]:
            remaining = [field for field in constants if field != excluded]
            for prefix in (remaining[:size] for size in range(len(remaining) + 1)):
                if (
                    len(prefix) >= settings.similarity * leaf[0]
                    and sum(t != WILDCARD for _, t in prefix) >= settings.min_constants
                ):
                    candidates.add((leaf, frozenset(prefix)))
                    break
        return candidates

    docs_by_template = defaultdict(set)
    for n, _, pattern in lines:
        for template in get_templates(pattern):
            docs_by_template[template].add(docs[n])
    return [
        (n, line_no)
        for n, line_no, pattern in lines
        if any(
            len(docs_by_template[t]) >= settings.min_docs
            for t in get_templates(pattern)
        )
    ]


@pytest.mark.usefixtures("either_plan")
def test_recurring_lines_match_brute_force(spark):
    rng = Random(4)
    settings = TreeSettings(depth=1, similarity=0.75, min_constants=2, min_docs=3)

    def generate_line() -> str:
        tokens = rng.choices(
            ["a", "b", "c", "d", "é", "7", "x@y"],
            [12, 4, 1, 1, 1, 2, 1],
            k=rng.randrange(7),
        )
        return rng.choice([" ", "\t", "  "]).join(tokens) + rng.choice(["", "\r"])

    docs = [
        "\n".join(generate_line() for _ in range(rng.randrange(1, 6)))
        for _ in range(150)
    ]
    docs += [*docs[:20], *texts.EDGE_CASE_TEXTS]
    recurring_df = LineTemplates(
        texts.documents(spark, docs), settings
    ).recurring_lines()
    assert_rows_equal(
        recurring_df.select("doc_id", "line_no"), recurring_lines(docs, settings)
    )
    rows = recurring_df.collect()
    assert all(
        row.n_docs == len({docs[r.doc_id] for r in rows if r.template == row.template})
        for row in rows
    )


def test_finds_low_frequency_templates_in_large_leaf(spark):
    # Synthetic bylines: one template shares a name with a high-frequency line, and in eleven others the names are
    # more frequent than the template-specific tokens.
    lines = [f"Posted by {name} in the news section today" for name in NAMES]
    lines += ["Posted by Ana for all our dear readers"] * 100
    lines += [
        f"Written by {name} at{c} desk{c} for{c} page{c}"
        for c in "abcdefghijk"
        for name in NAMES
    ]
    docs = [
        f"{line}\n{n}"
        for n, line in enumerate([*lines, "Posted by nobody whom we know at all"])
    ]
    recurring_df = LineTemplates(texts.documents(spark, docs)).recurring_lines()
    expected = [(n, 0, 100 if "readers" in line else 6) for n, line in enumerate(lines)]
    assert_rows_equal(recurring_df.drop("template"), expected)


@pytest.mark.usefixtures("either_plan")
def test_removes_passages_over_fifty_words_shared_by_two_distinct_texts(spark):
    def make_lines(seed: int, *lengths: int) -> list[str]:
        return [
            " ".join(texts.words(seed + n, length)) for n, length in enumerate(lengths)
        ]

    long_passages = [
        make_lines(100, 51),
        make_lines(200, 3, 60, 4),
        make_lines(300, 20, 20, 11),
        make_lines(400, *[6] * 30),
    ]
    # Fifty words is below the threshold, and lines that differ by a number are not exact matches.
    retained_passages = [make_lines(500, 50), make_lines(600, 25, 25)] * 2 + [
        [f"{make_lines(700, 60)[0]} {n}"] for n in range(2)
    ]
    passages = long_passages * 2 + retained_passages
    docs = [
        (n, "\n".join([f"{n}", *passage, f"-{n}"]))
        for n, passage in enumerate(passages)
    ]
    docs += [docs[0], docs[8], (20, "\n".join(make_lines(800, 60) * 2))]
    templates = LineTemplates(texts.create_df(spark, docs))
    for keep_first, trimmed_ids in [(False, range(8)), (True, range(4, 8))]:
        expected = [
            (n, f"{n}\n-{n}", len(passages[n])) if n in trimmed_ids else (n, text, 0)
            for n, text in docs
        ]
        assert_rows_equal(templates.report(keep_first).drop("n_lines"), expected)


def test_removes_template_lines_and_preserves_prose(spark):
    bodies = [texts.generate_prose(n, 100_000 if n == 5 else 72) for n in range(6)]
    docs = [
        f"{make_byline(n)}\n{body}\n\n{n} {n}\nAll rights reserved."
        for n, body in enumerate(bodies)
    ]
    rare_line_docs = [
        f"{texts.generate_prose(n + 10, 30)}\nOnly four texts say this."
        for n in range(4)
    ]
    unchanged_docs = [
        *rare_line_docs,
        *[texts.generate_prose(20)] * 9,
        *texts.EDGE_CASE_TEXTS,
    ]
    report_df = LineTemplates(texts.documents(spark, docs + unchanged_docs)).report()
    expected = [
        (n, f"{body}\n\n{n} {n}", docs[n].count("\n") + 1, 2)
        for n, body in enumerate(bodies)
    ]
    expected += [
        (n, text, 0 if text is None else text.count("\n") + 1, 0)
        for n, text in enumerate(unchanged_docs, 6)
    ]
    assert_rows_equal(report_df, expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(report_df))


def test_keep_first_retains_first_occurrence_and_edge_case_rows_pass_through(spark):
    def make_rows(byline_indices: set[int]) -> list[tuple]:
        ids = [None, 9, 9, 3, 5]
        rows = [
            (
                ids[n],
                "\n".join(
                    [make_byline(n)] * (n in byline_indices)
                    + [texts.generate_prose(n, 30)]
                ),
            )
            for n in range(5)
        ]
        return [*rows, rows[4], (8, rows[3][1]), (1, None)]

    docs_df = texts.with_conflicting_columns(
        texts.create_df(
            spark, [*make_rows({0, 1, 2, 3, 4}), (7, f"{make_byline(5)}\n ")]
        )
    )
    templates = LineTemplates(docs_df)
    for keep_first, byline_indices in [(False, set()), (True, {3})]:
        assert_rows_equal(
            templates.cleaned(keep_first),
            texts.with_conflicting_columns(
                texts.create_df(spark, make_rows(byline_indices))
            ),
        )
