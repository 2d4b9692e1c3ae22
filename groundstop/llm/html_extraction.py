"""Main-text extraction from web pages using tag path ratios.

An article's paragraphs share one tag path from the root and are long and heavily punctuated, while menus and
notices are short with little punctuation. Text length and punctuation are therefore aggregated per path rather
than per block, so short paragraphs are retained with the long ones. Each ratio is smoothed over neighbouring
paths, the two are combined into one score, and paths scoring close to the maximum are classified as content.
"""

import math
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from operator import attrgetter
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundstop.errors import InvalidSetting
from groundstop.llm.batches import make_text_udf

# Minimum fraction of the page's best score for a path to count as content.
THRESHOLD = 0.4

# Void elements have no content, inline elements do not end a text block, and prose elements structure body text.
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
_INLINE_TAGS = {
    *(
        "a",
        "abbr",
        "acronym",
        "b",
        "bdi",
        "bdo",
        "big",
        "cite",
        "code",
        "data",
        "del",
        "dfn",
        "em",
        "font",
        "i",
    ),
    *(
        "ins",
        "kbd",
        "mark",
        "nobr",
        "picture",
        "q",
        "rp",
        "rt",
        "ruby",
        "s",
        "samp",
        "small",
        "span",
        "strike",
    ),
    *("strong", "sub", "sup", "time", "tt", "u", "var"),
}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE_TAGS = _HEADING_TAGS | {
    *(
        "blockquote",
        "caption",
        "dd",
        "dl",
        "dt",
        "figcaption",
        "figure",
        "hgroup",
        "li",
        "ol",
        "p",
        "pre",
        "section",
    ),
    *("table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"),
}
# Elements whose content is not rendered as text, and semantic elements that surround the main content.
_IGNORED_TAGS = {
    *(
        "audio",
        "button",
        "canvas",
        "iframe",
        "noscript",
        "object",
        "script",
        "select",
        "style",
        "svg",
        "template",
    ),
    *("textarea", "title", "video"),
}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_KEYWORDS = {
    *(
        "ad",
        "ads",
        "advert",
        "advertisement",
        "advertising",
        "alert",
        "aside",
        "banner",
        "breadcrumb",
        "breadcrumbs",
    ),
    *(
        "comment",
        "comments",
        "complementary",
        "consent",
        "contentinfo",
        "cookie",
        "cookies",
        "copyright",
        "dialog",
    ),
    *(
        "feedback",
        "foot",
        "footer",
        "gdpr",
        "header",
        "login",
        "masthead",
        "menu",
        "modal",
        "nav",
        "navbar",
    ),
    *(
        "navigation",
        "newsletter",
        "notice",
        "pagination",
        "popup",
        "promo",
        "recommended",
        "related",
        "replies",
    ),
    *(
        "reply",
        "responses",
        "share",
        "side",
        "sidebar",
        "signup",
        "social",
        "sponsor",
        "sponsored",
        "subscribe",
    ),
    *("toolbar", "widget"),
}
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
}
_PUNCTUATION = ".,;:!?…。，、；：！？"
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Decay factors for propagating a ratio across a prose element and across any other element.
_WITHIN_PROSE, _ACROSS_BOXES = 0.95, 0.2
# Weight of scores outside the article or main landmark, on pages that have one.
_OUTSIDE_LANDMARK_WEIGHT = 0.03
_LANDMARKS = {"main": 1, "article": 2}
# Exponent on the accumulated decay that penalises a path's distance from the headline or the best path.
_SMOOTHING_FACTOR = 0.25


@lru_cache(maxsize=4096)
def _looks_like_boilerplate(tag: str, names: str, in_landmark: bool) -> bool:
    semantic_names = " ".join(
        name for name in names.split() if not name.startswith(("has-", "no-", "with-"))
    )
    matches = {
        word.lower() for word in _NAME_WORD_PATTERN.findall(semantic_names)
    } & _BOILERPLATE_KEYWORDS | {tag} & _BOILERPLATE_TAGS
    return tag not in ("html", "body", "main") and bool(
        matches - {"header"} if in_landmark else matches
    )


@dataclass(eq=False, slots=True)
class _TagPath:
    """A root-to-node path of tags and their classes, with aggregate statistics for its text blocks."""

    tag: str = ""
    parent: Self | None = None
    is_suspect: bool = False
    landmark: int = 0
    fading: float = 1.0
    children: dict[tuple, Self] = field(default_factory=dict)
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    marks: int = 0

    def extended(self, tag: str, names: str) -> Self:
        is_suspect = _looks_like_boilerplate(tag, names, self.landmark > 0)
        decay = (
            _WITHIN_PROSE
            if tag in _PROSE_TAGS or self.landmark == _LANDMARKS["article"]
            else _ACROSS_BOXES
        )
        return type(self)(
            tag, self, is_suspect, max(self.landmark, _LANDMARKS.get(tag, 0)), decay
        )


class _Page(HTMLParser):
    """Parse a page into ordered text ``blocks`` and their tag ``paths``, with parents listed before children."""

    def __init__(self, html: str):
        super().__init__()
        self.paths, self.blocks = [_TagPath()], []
        self._open = [("", self.paths[0], False)]
        self._depths = Counter()
        self._unseen = 0
        self._pieces = []
        self._link_chars = 0
        self._after_break = False
        # Marked sections are invalid HTML and would make HTMLParser raise. Treat them as comments, as browsers do.
        self.feed(html.replace("<![", "<!x["))
        if not re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag == "hr" or (tag == "br" and self._after_break):
                self._end_block()
            elif tag == "br":
                self._pieces.append(" ")
                self._after_break = True
            return
        is_block = self._breaks_text(tag)
        if is_block:
            self._end_block()
            while (
                parent_tag := self._open[-1][1].tag
            ) == "p" or parent_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(parent_tag)
        _, path, is_parent_hidden = self._open[-1]
        names, is_hidden = _parse_attributes(tag, dict(attrs)) if attrs else ("", False)
        if is_block:
            if (tag, names) not in path.children:
                path.children[tag, names] = path.extended(tag, names)
                self.paths.append(path.children[tag, names])
            path = path.children[tag, names]
        elif names and not (self._depths["pre"] or self._depths["code"]):
            is_hidden = is_hidden or _looks_like_boilerplate(tag, names, True)
        self._open.append(
            (tag, path, is_parent_hidden or is_hidden or tag in _IGNORED_TAGS)
        )
        self._depths[tag] += 1
        self._unseen += tag in _IGNORED_TAGS

    def handle_endtag(self, tag: str) -> None:
        if not self._depths[tag] or (
            tag in _INLINE_TAGS and self._open[-1][0] not in _INLINE_TAGS
        ):
            return
        if self._breaks_text(tag):
            self._end_block()
        closed_tag = None
        while closed_tag != tag and not (
            tag in _INLINE_TAGS and self._open[-1][0] not in _INLINE_TAGS
        ):
            closed_tag = self._open.pop()[0]
            self._depths[closed_tag] -= 1
            self._unseen -= closed_tag in _IGNORED_TAGS

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._depths["a"] else 0
            self._after_break = self._after_break and data.isspace()

    def _breaks_text(self, tag: str) -> bool:
        return not (self._unseen or tag in _INLINE_TAGS or tag in _IGNORED_TAGS)

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            path = self._open[-1][1]
            path.blocks += 1
            path.chars += len(text)
            path.link_chars += min(self._link_chars, len(text))
            path.marks += sum(map(text.count, _PUNCTUATION))
            self.blocks.append((path, text))
        self._pieces, self._link_chars, self._after_break = [], 0, False


def _parse_attributes(tag: str, attributes: dict[str, str | None]) -> tuple[str, bool]:
    """Return an element's class, role and id names with digits removed, and whether it is hidden."""
    # Heading and section ids are anchors generated from their text, so only an exact keyword indicates a role.
    is_anchor = (tag in _HEADING_TAGS or tag == "section") and (
        attributes.get("id") or ""
    ) not in _BOILERPLATE_KEYWORDS
    names = " ".join(
        attributes.get(key) or ""
        for key in ("class", "role", "id")[: 2 if is_anchor else 3]
    )
    style = (attributes.get("style") or "").replace(" ", "").lower()
    is_hidden = (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )
    return re.sub(r"\d+", "", names).strip(), is_hidden


def _smooth_ratios(ratios: dict[_TagPath, float]) -> dict[_TagPath, float]:
    """Propagate ratios through the path tree, decaying at each step, and return the maximum for each path."""
    smoothed = dict(ratios)
    child_paths = [path for path in ratios if path.parent]
    for path in reversed(child_paths):
        # A table containing the best text outside any landmark is treated as a layout table.
        decay = (
            _ACROSS_BOXES if path.tag == "table" and not path.landmark else path.fading
        )
        smoothed[path.parent] = max(
            smoothed[path.parent], smoothed[path] * decay, ratios[path] * _WITHIN_PROSE
        )
    for path in child_paths:
        smoothed[path] = max(smoothed[path], smoothed[path.parent] * path.fading)
    return smoothed


def _exclude_boilerplate_paths(
    paths: list[_TagPath], is_boilerplate: Callable[[_TagPath], bool]
) -> list[_TagPath]:
    retained_paths = {paths[0]: None}
    for path in paths[1:]:
        if path.parent in retained_paths and not is_boilerplate(path):
            retained_paths[path] = None
    return list(retained_paths)


def _candidates(paths: list[_TagPath]) -> list[_TagPath]:
    """Return the paths outside boilerplate such as menus, forms and comments.

    A form or a container with a boilerplate-like name is kept as a page wrapper if it contains most of the page's
    text and an ``h1`` or ``main`` element. If no headline or landmark exists outside suspected boilerplate, nested
    boilerplate can stand in for that element.
    """
    char_counts = Counter()
    core_tag_counts = Counter()
    suspect_counts = Counter()
    for path in reversed(paths):
        char_counts[path] += path.chars - path.link_chars
        char_counts[path.parent] += char_counts[path]
        core_tag_counts[path.parent] += core_tag_counts[path] + (
            path.tag in ("h1", "main")
        )
        suspect_counts[path.parent] += suspect_counts[path] + path.is_suspect
    has_main_content = any(
        path.landmark or path.tag == "h1"
        for path in _exclude_boilerplate_paths(paths, attrgetter("is_suspect"))
    )

    def is_wrapper(path: _TagPath) -> bool:
        fraction = char_counts[path] / max(char_counts[None], 1)
        wraps_page = (core_tag_counts[path] and fraction > 0.5) or (
            suspect_counts[path] and fraction > 0.8 and not has_main_content
        )
        return bool(wraps_page) and (
            path.tag == "form" or path.tag not in _BOILERPLATE_TAGS
        )

    return _exclude_boilerplate_paths(
        paths, lambda path: path.is_suspect and not is_wrapper(path)
    )


def _extract_content_blocks(html: str, threshold: float) -> list[str]:
    page = _Page(html)
    paths = _candidates(page.paths)
    landmark = max(
        (path.landmark for path in paths if path.chars > path.link_chars), default=0
    )

    def compute_ratio(path: _TagPath, count: int) -> float:
        """Normalise ``count`` by the square root of the block count, so many paragraphs outweigh a single one."""
        weight = _OUTSIDE_LANDMARK_WEIGHT ** max(landmark - path.landmark, 0)
        return (
            count / math.sqrt(path.blocks) * (1 - path.link_chars / path.chars) * weight
            if path.blocks
            else 0.0
        )

    length_ratios = _smooth_ratios(
        {path: compute_ratio(path, path.chars) for path in paths}
    )
    punctuation_ratios = _smooth_ratios(
        {path: compute_ratio(path, path.marks + 1) for path in paths}
    )
    scores = {
        path: math.sqrt(length_ratios[path] * punctuation_ratios[path])
        for path in paths
        if path.blocks
    }
    if not scores:
        return []

    def weight_by_proximity(anchor: _TagPath | None) -> dict[_TagPath, float]:
        proximity = _smooth_ratios({path: float(path is anchor) for path in paths})
        return {
            path: score * max(proximity[path], 1e-6) ** _SMOOTHING_FACTOR
            for path, score in scores.items()
        }

    # Reader comments also look like prose, so penalise distance from the headline and then from the best path.
    weighted_scores = weight_by_proximity(
        next((path for path in scores if path.tag == "h1"), None)
    )
    scores = weight_by_proximity(
        best_path := max(weighted_scores, key=weighted_scores.get)
    )
    min_score = threshold * scores[best_path]

    # A heading often sits outside its paragraphs' container, so also keep it when the following block is kept.
    content_blocks, should_keep = [], False
    for path, text in reversed([block for block in page.blocks if block[0] in scores]):
        is_heading = path.tag in _HEADING_TAGS
        is_link_heavy = path.link_chars > 0.8 * path.chars
        is_content = 0 < scores[path] >= min_score and (is_heading or not is_link_heavy)
        should_keep = is_content or (should_keep and is_heading and not is_link_heavy)
        content_blocks += [text] * should_keep
    return content_blocks[::-1]


def main_text(html: Column | str, threshold: float = THRESHOLD) -> Column:
    """Extract a page's main text as content blocks in document order, one per line.

    Character references are decoded, and whitespace within a block is collapsed to a single space. One ``br``
    counts as whitespace and two end a block. Malformed markup is parsed on a best-effort basis. Returns '' for
    null HTML or a page without text.
    """
    if not 0 < threshold <= 1:
        raise InvalidSetting(f"The threshold must lie in (0, 1], not {threshold}")

    def extract(pages: pa.LargeBinaryArray) -> list[str]:
        decoded = (page.decode("utf-8-sig", "replace") for page in pages.to_pylist())
        return ["\n".join(_extract_content_blocks(page, threshold)) for page in decoded]

    return make_text_udf(extract, pa.string())(html)


def extract_articles(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return page_id, url, text (see ``main_text``) and n_chars for each row of ``pages`` (page_id, url, html)."""
    texts = pages.select("page_id", "url", main_text("html", threshold).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
