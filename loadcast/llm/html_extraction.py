"""Extract the main text of web pages by inferring each host's template from equivalence classes.

1. Tokenize each page into element starts, element ends and text blocks, each with its DOM path.
2. Compute each token's occurrence vector: its count on every page of the host. Frequent tokens with
   equal vectors form an equivalence class, because the same template fragment generates them.
3. Validate the classes. A valid class contains markup and, on nearly all pages, its tokens appear
   in the same order within one gap of the enclosing class. These nested classes form the template.
4. Treat non-template text as the content of the template's slots. The article is the container
   whose slots hold the most distinct text across the host.

Markup such as ``nav`` or ``class="sidebar"`` is an additional signal, and the only one available
for a host with a single page.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    expr,
    inline,
    length,
    lit,
    lower,
    max_by,
    nullif,
    regexp_extract,
    struct,
    to_json,
    xxhash64,
)

from loadcast.llm.frames import batch_udf, unpack_documents, to_utf8_bytes
from loadcast.llm.html_outline import HEADING_TAGS, Block, Element, Outline
from loadcast.operators.lookup import join_lookup
from loadcast.session import Stage, staging

# A template token must appear on at least this fraction of a host's pages. This caps a template at
# twice the token count of the host's average page.
MIN_FREQUENT_RATIO = 0.5
MIN_VALID_RATIO = 0.9

# Minimum number of supporting pages required to drop text from inside an article.
MIN_SUPPORT_PAGES = 5
# A slot is a menu if its link density reaches the first threshold. It is rotating boilerplate if
# its distinct-text ratio, relative to the article's, is below the second.
MENU_LINK_DENSITY = 0.6
ROTATING_DISTINCT_RATIO = 0.25

# Container score weights: a boost inside <article> or <main>, and a penalty outside the template.
LANDMARK_WEIGHT, UNEXPECTED_WEIGHT = 10.0, 0.5


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from ``html`` into ``text`` and add ``n_chars``. ``url`` gives the host.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines; ``br`` ends a block. Pages are never truncated. Null or empty HTML, or a page with
    no article, produces an empty string. A page whose URL is null or has no host is processed
    without a template. Pages are deduplicated for template inference, but every input row gets a
    result. See :mod:`loadcast.llm` for the handling of empty tables and extra columns.
    """
    packed_df = pages.select(
        host("url"), to_utf8_bytes("html").alias("html"), struct("*").alias("rest")
    )
    with staging(pages.sparkSession) as stage:
        joined = join_lookup(packed_df, infer_templates(packed_df, stage), ["host"])
    extracted = joined.withColumn(
        "text", batch_udf(_extract_articles, "string")("html", "template")
    )
    results = {"text": col("text"), "n_chars": length("text").cast("long")}
    return unpack_documents(extracted, pages, results)


def host(url_column: str) -> Column:
    """Extract the lowercase hostname from a URL column, or null if there is none."""
    hostname = regexp_extract(
        url_column, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return nullif(lower(hostname), lit("")).alias("host")


def infer_templates(pages: DataFrame, stage: Stage) -> DataFrame:
    """Infer a JSON ``template`` per ``host`` from binary ``html``, to be read by :class:`Template`."""
    tokenize_udf = batch_udf(
        _tokenize_pages,
        """sequence array<long>, tokens array<struct<token: long, occurrences: int, slot: long,
        container: long, chars: int, link_chars: int>>""",
    )
    pages_with_host = pages.filter("host IS NOT NULL")
    tokenized = pages_with_host.select(
        "host", xxhash64("html").alias("page"), tokenize_udf("html").alias("o")
    )
    outlines = stage(
        tokenized.select("host", "page", "o.*").dropDuplicates(["host", "page"])
    )
    tokens = stage(_occurrence_vectors(outlines))
    members = stage(_equivalence_classes(tokens, outlines))

    # Invalid classes get no placement: their elements keep their slots and their text is content.
    with_placements = members.join(
        _valid_placements(members, outlines), ["host", "cls"], "left"
    )
    with_stats = with_placements.join(
        _compute_slot_stats(tokens), ["host", "token"], "left"
    )
    return _serialize_templates(
        with_stats.withColumn("mass", col("mass") / col("occurrences"))
    )


def _occurrence_vectors(outlines: DataFrame) -> DataFrame:
    """Aggregate to one row per host and token, with an occurrence fingerprint in ``vector``.

    The fingerprint sums a hash per occurrence. That hash depends only on the page, so equal vectors
    give equal sums, and partial aggregation works for hosts with any number of pages.
    """
    page_tokens = outlines.select("host", "page", inline("tokens"))
    hash_sums = (
        F.sum(col("occurrences") * F.hash("page", lit(seed)).cast("long"))
        for seed in range(2)
    )
    return page_tokens.groupBy("host", "token").agg(
        xxhash64(*hash_sums).alias("vector"),
        count("*").alias("pages"),
        F.sum("occurrences").alias("occurrences"),
        *(
            F.min(name).alias(name)
            for name in ("slot", "container", "chars", "link_chars")
        ),
    )


def _equivalence_classes(tokens: DataFrame, outlines: DataFrame) -> DataFrame:
    """Return the frequent tokens whose equivalence class ``cls`` contains markup.

    Text-only classes are excluded because they are just duplicated content.
    """
    page_counts = outlines.groupBy("host").agg(count("*").alias("host_pages"))
    repeated = join_lookup(tokens.filter("pages > 1"), page_counts, ["host"], "inner")
    frequent = repeated.filter(col("pages") >= MIN_FREQUENT_RATIO * col("host_pages"))
    has_markup = bool_or(col("slot").isNull()).over(
        Window.partitionBy("host", "vector")
    )
    classes = frequent.withColumn("has_markup", has_markup).filter("has_markup")
    return classes.select(
        "host", "token", col("vector").alias("cls"), "pages", "occurrences"
    )


def _valid_placements(members: DataFrame, outlines: DataFrame) -> DataFrame:
    """Return the ``placement`` of each class ordered and nested identically on nearly all its pages."""
    placements_udf = batch_udf(
        _compute_placements, "array<struct<cls: long, placement: long>>"
    )
    pages = join_lookup(
        outlines.select("host", "sequence"),
        _serialize_templates(members),
        ["host"],
        "inner",
    )
    placements = pages.select("host", inline(placements_udf("sequence", "template")))
    placement_counts = placements.groupBy("host", "cls", "placement").count()
    most_common = placement_counts.groupBy("host", "cls").agg(
        max_by("placement", "count").alias("placement"),
        (F.max("count") / F.sum("count")).alias("share"),
    )
    return most_common.filter(col("share") >= MIN_VALID_RATIO).drop("share")


def _compute_slot_stats(tokens: DataFrame) -> DataFrame:
    """Compute each element's link density, distinct-text ratio, and own and contained text length."""
    text_tokens = tokens.filter("slot IS NOT NULL")
    non_link_chars = F.sum(col("chars") - col("link_chars"))
    slot_stats = text_tokens.groupBy("host", col("slot").alias("token")).agg(
        expr("sum(occurrences * link_chars) / sum(occurrences * chars)").alias(
            "link_share"
        ),
        (count("*") / F.sum("pages")).alias("variety"),
        non_link_chars.alias("own_chars"),
    )
    container_stats = text_tokens.groupBy("host", col("container").alias("token")).agg(
        non_link_chars.alias("mass")
    )
    return slot_stats.join(container_stats, ["host", "token"], "full")


def _serialize_templates(members: DataFrame) -> DataFrame:
    entries = collect_list(struct(*members.drop("host", "occurrences").columns))
    return members.groupBy("host").agg(to_json(entries).alias("template"))


class Template:
    """A host's frequent tokens, parsed from a JSON array with one object per token."""

    def __init__(self, template_json: str | None):
        self.entries = {
            entry["token"]: entry for entry in json.loads(template_json or "[]")
        }
        self.classes = {token: entry["cls"] for token, entry in self.entries.items()}

    @classmethod
    def of_rows(cls, column: pa.Array) -> Iterator[Template]:
        """Return the template for each row, parsing each distinct value only once."""
        encoded = column.dictionary_encode(null_encoding="encode")
        templates = [
            cls(template_json) for template_json in encoded.dictionary.to_pylist()
        ]
        return (templates[index] for index in encoded.indices.to_pylist())

    def article(self, page: Outline) -> list[Block]:
        """Return the text blocks that make up the page's article."""
        placements = hash_class_placements(page.tokens, self.classes)
        template_tokens = {
            token
            for token, entry in self.entries.items()
            if "placement" in entry
            and entry["placement"] == placements.get(entry["cls"])
        }
        max_boilerplate_depth = min(
            (e.furniture for e in page.elements if e.landmark is e), default=0
        )
        candidates = [
            block
            for block in page.blocks
            if block.element.furniture <= max_boilerplate_depth
        ]
        if not candidates:
            return []
        container = self._main_container(candidates, template_tokens)
        blocks = _get_content_blocks(page, container)

        slots = (self.entries.get(block.element.path, {}) for block in blocks)
        article_variety = max(slots, key=lambda slot: slot.get("own_chars", 0)).get(
            "variety", 0.0
        )
        filtered = [
            block
            for block in blocks
            if not self._is_stock(block, template_tokens, article_variety)
        ]
        return filtered or blocks

    def _main_container(
        self, blocks: list[Block], template_tokens: set[int]
    ) -> Element:
        chars_by_container = Counter()
        for block in blocks:
            content_chars = (
                0
                if block.token in template_tokens
                else len(block.text) - block.link_chars
            )
            chars_by_container[block.element.container] += content_chars

        def score_container(container: Element) -> tuple[int, float, int]:
            entry = self.entries.get(container.path, {})
            expected_chars = entry.get(
                "mass", UNEXPECTED_WEIGHT * chars_by_container[container]
            )
            weight = LANDMARK_WEIGHT if container.landmark else 1
            return (
                -container.furniture,
                weight * expected_chars,
                chars_by_container[container],
            )

        return max(chars_by_container, key=score_container)

    def _is_stock(
        self, block: Block, template_tokens: set[int], article_variety: float
    ) -> bool:
        """Return whether the block is template text, part of a menu, or rotating boilerplate."""
        if (
            block.token in template_tokens
            and self.entries[block.token]["pages"] >= MIN_SUPPORT_PAGES
        ):
            return True
        if block.element.tag in HEADING_TAGS:
            return False
        slot = self.entries.get(block.element.path, {})
        if slot.get("pages", 0) < MIN_SUPPORT_PAGES:
            is_mostly_links = block.link_chars >= MENU_LINK_DENSITY * len(block.text)
            return is_mostly_links and not block.element.landmark
        is_rotating = slot["variety"] < ROTATING_DISTINCT_RATIO * article_variety
        return is_rotating or slot["link_share"] >= MENU_LINK_DENSITY


def hash_class_placements(
    tokens: Sequence[int], classes: Mapping[int, int]
) -> dict[int, int | None]:
    """Return each class's placement on a page: a hash of the preceding token and its own, in order.

    The placement is ``None`` if the class spans a token of an earlier, still open class, or if its
    occurrences are inconsistent. Such classes are excluded and the nesting is recomputed.
    """
    class_sizes = Counter(classes.values())
    invalid = set()
    while True:
        placements, open_classes, failed = {}, {}, set()
        for token in tokens:
            if (cls := classes.get(token)) is None or cls in invalid:
                continue
            if cls not in open_classes:
                open_classes[cls] = [next(reversed(open_classes.values()), [0])[-1]]
            while next(reversed(open_classes)) != cls:
                failed.add(open_classes.popitem()[0])
            open_classes[cls].append(token)
            if len(open_classes[cls]) > class_sizes[cls]:
                placements.setdefault(cls, set()).add(
                    hash(tuple(open_classes.pop(cls)))
                )
        inconsistent = {cls for cls, hashes in placements.items() if len(hashes) > 1}
        if not (failed := failed or set(open_classes) or inconsistent):
            return {
                cls: hashes.pop() for cls, hashes in placements.items()
            } | dict.fromkeys(invalid)
        invalid |= failed


def _get_content_blocks(page: Outline, container: Element) -> list[Block]:
    """Return the headline and the blocks of the container, its same-named siblings or its <article>."""
    landmark, sections = container.landmark, [container]
    if landmark and landmark.tag == "article":
        sections = [landmark]
    elif container.is_named:
        same_path = (
            element for element in page.elements if element.path == container.path
        )
        sections = [
            element for element in same_path if element.parent is container.parent
        ]
    blocks = [
        block
        for section in sections
        for block in page.blocks[section.first_block : section.end_block]
    ]

    def is_content(block: Block) -> bool:
        return block.element.furniture <= container.furniture

    blocks = list(filter(is_content, blocks)) or blocks
    if all(block.element.tag != "h1" for block in blocks):
        preceding = filter(is_content, page.blocks[: sections[0].first_block])
        blocks = [block for block in preceding if block.element.tag == "h1"][
            -1:
        ] + blocks
    return blocks


def _parse_outlines(sources: pa.Array) -> Iterator[Outline]:
    return (Outline(source.decode(errors="replace")) for source in sources.to_pylist())


def _tokenize_pages(sources: pa.Array) -> list[tuple]:
    """Return each page's token sequence and distinct tokens. Only text tokens have a slot."""
    rows = []
    for page in _parse_outlines(sources):
        text_metadata = {
            b.token: (
                b.element.path,
                b.element.container.path,
                len(b.text),
                b.link_chars,
            )
            for b in page.blocks
        }
        token_counts = Counter(page.tokens).items()
        rows.append(
            (
                page.tokens,
                [(t, n, *text_metadata.get(t, (None,) * 4)) for t, n in token_counts],
            )
        )
    return rows


def _compute_placements(sequences: pa.Array, templates: pa.Array) -> list[list[tuple]]:
    pages = zip(sequences.to_numpy(zero_copy_only=False), Template.of_rows(templates))
    return [
        list(hash_class_placements(tokens.tolist(), t.classes).items())
        for tokens, t in pages
    ]


def _extract_articles(sources: pa.Array, templates: pa.Array) -> list[str]:
    pages = zip(_parse_outlines(sources), Template.of_rows(templates))
    return [
        "\n".join(block.text for block in template.article(page))
        for page, template in pages
    ]
