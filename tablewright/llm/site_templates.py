"""Extract the main text of web pages by removing each site's template (Gibson, Punera and Tomkins,
2005).

Every element's subtree is hashed, Spark counts how many pages of each host contain it, and
recurring subtrees are removed. Counting misses boilerplate that varies between pages, such as
reader comments, and doesn't work on hosts with few pages, so elements whose markup identifies them
as boilerplate are removed as well.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass
from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    lower,
    regexp_replace,
    regexp_substr,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tablewright.llm.frames import (
    as_long_id,
    map_slices,
    stored,
    as_valid_utf8,
    temp_table_store,
)
from tablewright.llm.html_blocks import Element, Page
from tablewright.runtime import spread

_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li td blockquote pre a b i em strong span code".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer menu dialog search button select label".split()
)
_LIST_TAGS = frozenset("ul ol div section table".split())
_ROOT_TAGS = frozenset("html body main".split())
_INVERT_MASK = bytes.maketrans(b"\0\1", b"\1\0")

# Keywords in a class, id or role that indicate boilerplate around an article.
_BOILERPLATE_WORDS = re.compile(
    r"""(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo|banner
    |nav|navbar|navigation|menu|menubar|breadcrumbs?|pagination|pager
    |masthead|topbar|footer|contentinfo|copyright
    |sidebar|complementary|widget|related|recommended|share|sharing|social
    |cookies?|consent|notice|alert|popup|modal|dialog|newsletter|subscribe|signup|login|search
    |comments?|reply|replies)(?![a-z])""",
    re.VERBOSE,
)
_HEADER_WORD = re.compile(r"(?<![a-z])header(?![a-z])")
_LABEL_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I
)
_HIDDEN = re.compile(
    r"""\shidden(?![\w-])|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I
)


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying a subtree as part of a site's template.

    A subtree must appear on at least ``min_pages`` and ``min_share`` of its host's pages. The share
    is ignored once it reaches ``enough_pages``, so menus are also removed from small sections of a
    large host.

    Articles contain quotations and are republished with minor edits, so a subtree inside an
    article, or a prose element without a class, must always meet ``prose_pages`` and
    ``prose_share`` instead.
    """

    min_pages: int = 3
    min_share: float = 0.01
    prose_pages: int = 5
    prose_share: float = 0.8
    enough_pages: int = 50


class _Layout:
    """Markup-based classification of a page's text runs, stored as masks with one byte per run."""

    def __init__(self, html: str | None) -> None:
        self.page = page = Page(html)
        self._lengths = [0, *accumulate(map(len, page.runs))]
        labelled = [(element, self._labels(element)) for element in page.elements]
        articles = [
            e
            for e, labels in labelled
            if e.name == "article" or "article body" in labels
        ]
        main_elements = [
            e for e, labels in labelled if e.name == "main" or labels == "main"
        ]
        self._headings = self._marks(
            [e for e in page.elements if e.name in ("h1", "main")]
        )
        self._in_article = self._marks(articles + main_elements)
        self.furniture = self._marks(
            [e for e, labels in labelled if self._is_furniture(e, labels)]
        )

        def exclude_boilerplate(elements: list[Element]) -> list[Element]:
            return [e for e in elements if self.furniture.find(0, e.first, e.end) >= 0]

        content = exclude_boilerplate(articles) or exclude_boilerplate(main_elements)
        wrappers = [e for e in content if self._is_wrapper(e)]
        self.content = self._marks(wrappers or content)
        non_content_mask = (
            self.content.translate(_INVERT_MASK)
            if content
            else self._marks(self._link_lists())
        )
        self.furniture = bytearray(map(max, self.furniture, non_content_mask))

    @staticmethod
    def _labels(element: Element) -> str:
        if "=" not in element.attributes:
            return ""
        values = " ".join(
            value.strip("\"'") for value in _LABEL_ATTRIBUTE.findall(element.attributes)
        )
        return values and re.sub(r"(?<=[a-z])(?=[A-Z])", " ", values).lower()

    def _marks(self, elements: list[Element]) -> bytearray:
        mask = bytearray(len(self.page.runs))
        for element in elements:
            mask[element.first : element.end] = b"\1" * (element.end - element.first)
        return mask

    def _length(self, element: Element) -> int:
        return self._lengths[element.end] - self._lengths[element.first]

    def _is_wrapper(self, element: Element) -> bool:
        """Check if the element contains the title and most of the text, ignoring tag and labels."""
        has_title = self._headings.find(1, element.first, element.end) >= 0
        has_other_text = self._headings.find(0, element.first, element.end) >= 0
        has_article = (
            has_other_text or self._in_article.find(1, element.first, element.end) >= 0
        )
        return (
            has_title and has_article and 2 * self._length(element) > self._lengths[-1]
        )

    def _is_furniture(self, element: Element, labels: str) -> bool:
        if (
            element.name in _BOILERPLATE_TAGS
            or element.attributes
            and _HIDDEN.search(element.attributes)
        ):
            return True
        if not labels and element.name not in ("form", "header"):
            return False
        is_header = element.name == "header" or _HEADER_WORD.search(labels)
        has_boilerplate_hint = element.name == "form" or _BOILERPLATE_WORDS.search(
            labels
        )
        is_candidate = (
            has_boilerplate_hint or is_header and not self._in_article[element.first]
        )
        return (
            bool(is_candidate)
            and element.name not in _ROOT_TAGS
            and not self._is_wrapper(element)
        )

    def _link_lists(self) -> list[Element]:
        """Return containers with multiple text runs and high link density."""
        link_mask = self._marks(
            [element for element in self.page.elements if element.name == "a"]
        )
        cum_link_chars = [
            0,
            *accumulate(
                len(run) * is_link for run, is_link in zip(self.page.runs, link_mask)
            ),
        ]
        return [
            element
            for element in self.page.elements
            if element.name in _LIST_TAGS
            and element.end - element.first > 1
            and cum_link_chars[element.end] - cum_link_chars[element.first]
            >= 0.7 * self._length(element)
        ]

    def subtrees(self) -> list[int]:
        """Return each element's digest, with the lowest bit indicating whether it is prose."""
        return [
            element.digest & ~1
            | (
                self.content.find(1, element.first, element.end) >= 0
                or (element.name in _PROSE_TAGS and "class" not in element.attributes)
            )
            for element in self.page.elements
        ]

    def own_text(self) -> str:
        return "".join(compress(self.page.runs, self.furniture.translate(_INVERT_MASK)))

    def extract(self, template_hashes: Collection[int]) -> tuple[str, int, int]:
        """Return the main text and the character counts removed as template and as boilerplate."""
        is_template = (subtree in template_hashes for subtree in self.subtrees())
        template_mask = self._marks(list(compress(self.page.elements, is_template)))
        runs = self.page.runs
        removed_mask = list(map(max, template_mask, self.furniture))
        # Leave a space for a removed run with leading or trailing whitespace, since it may be the
        # only separator between its neighbours.
        output_runs = (
            " " * (run != run.strip()) if is_removed else run
            for run, is_removed in zip(runs, removed_mask)
        )
        template_chars, removed_chars = (
            sum(map(len, compress(runs, mask)))
            for mask in (template_mask, removed_mask)
        )
        return (
            " ".join("".join(output_runs).split()),
            template_chars,
            removed_chars - template_chars,
        )


def _pages_with_host(
    pages: DataFrame, id_col: str, url_col: str, html_col: str
) -> DataFrame:
    host = regexp_substr(lower(as_valid_utf8(url_col)), lit(r"(?<=//)[^/?#]+"))
    return spread(
        pages.select(
            as_long_id(id_col).alias("page_id"),
            as_valid_utf8(url_col).alias("url"),
            regexp_replace(host, r"^.*@|:\d*$", "").alias("host"),
            as_valid_utf8(html_col).alias("html"),
        )
    )


def learn_templates(
    pages: DataFrame,
    rule: TemplateRule = TemplateRule(),
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return one ``host, subtree`` row for each subtree hash that recurs on a host.

    Pages are deduplicated by main text, so copies and duplicate rows don't cause an article to be
    classified as a template. Pages without a host are ignored. All counts use map-side partial
    aggregation, so the work for a skewed host is distributed across its pages and subtrees.
    """

    def hash_subtrees(batch: pa.RecordBatch) -> tuple:
        layouts = [_Layout(html) for html in batch["html"].to_pylist()]
        content_hashes = [
            xxh3_64_intdigest(layout.own_text().encode()) >> 1 for layout in layouts
        ]
        subtrees = [list(set(layout.subtrees())) for layout in layouts]
        return batch["host"], content_hashes, pa.array(subtrees, pa.list_(pa.int64()))

    valid_pages = _pages_with_host(pages, id_col, url_col, html_col).filter(
        "host IS NOT NULL AND html != ''"
    )
    schema = "host STRING, version BIGINT, subtrees ARRAY<BIGINT>"
    with temp_table_store(pages.sparkSession, "page-subtrees") as store:
        distinct_pages = store(
            map_slices(
                valid_pages.select("host", "html"), hash_subtrees, schema, by="html"
            )
            .groupBy("host", "version")
            .agg(F.max("subtrees").alias("subtrees"))
        )
        host_totals = store(
            distinct_pages.groupBy("host").agg(count("*").alias("total"))
        )
        is_template = expr(
            f"""if(subtree % 2 = 1,
                pages >= {rule.prose_pages} AND pages >= {rule.prose_share} * total,
                pages >= {rule.min_pages}
                    AND pages >= least({rule.min_share} * total, {rule.enough_pages}))"""
        )
        templates = (
            distinct_pages.select("host", explode("subtrees").alias("subtree"))
            .groupBy("host", "subtree")
            .agg(count("*").alias("pages"))
            .filter(col("pages") >= min(rule.min_pages, rule.prose_pages))
            .join(host_totals, "host")
            .filter(is_template)
            .select("host", "subtree")
        )
        return stored(templates, "site-templates")


def _page_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return ``host, digest, template`` for each distinct page that contains template subtrees."""

    def hash_subtrees(batch: pa.RecordBatch) -> tuple:
        subtrees = [
            list(set(_Layout(html.as_py()).subtrees())) for html in batch["html"]
        ]
        return batch["host"], batch["digest"], pa.array(subtrees, pa.list_(pa.int64()))

    valid_pages = pages.filter("host IS NOT NULL AND html != ''").select(
        "host", "digest", "html"
    )
    schema = "host STRING, digest BIGINT, subtrees ARRAY<BIGINT>"
    matched_templates = (
        map_slices(valid_pages, hash_subtrees, schema, by="html")
        .select("host", "digest", explode("subtrees").alias("subtree"))
        .join(templates, ["host", "subtree"])
        .groupBy("host", "digest")
        .agg(collect_set("subtree").alias("template"))
    )
    return stored(matched_templates, "page-templates")


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return ``page_id, url, text, n_chars, template_chars, furniture_chars`` for every row.

    Character references are decoded, and whitespace within and between blocks is collapsed to one
    space. Null or empty HTML yields empty text; ids and URLs may be null or duplicated. Pages are
    parsed in full regardless of size or depth. Each page is joined only with the template subtrees
    it contains, so a host may have any number of them. Adaptive query execution handles the join
    skew from subtrees that appear on many pages.
    """

    def extract_batch(batch: pa.RecordBatch) -> tuple:
        results = [
            _Layout(html.as_py()).extract(frozenset(template.as_py() or ()))
            for html, template in zip(batch["html"], batch["template"])
        ]
        texts, template_chars, boilerplate_chars = map(list, zip(*results))
        return (
            batch["page_id"],
            batch["url"],
            texts,
            list(map(len, texts)),
            template_chars,
            boilerplate_chars,
        )

    keyed_pages = _pages_with_host(pages, id_col, url_col, html_col).withColumn(
        "digest", xxhash64("html")
    )
    # Avoid a broadcast join: the template lists grow with the page count and are much larger in
    # memory than on disk.
    return map_slices(
        keyed_pages.join(
            _page_templates(keyed_pages, templates).hint("merge"),
            ["host", "digest"],
            "left",
        ),
        extract_batch,
        """page_id BIGINT, url STRING, text STRING, n_chars BIGINT,
        template_chars BIGINT, furniture_chars BIGINT""",
        by="html",
    )
