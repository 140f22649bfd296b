"""Extract the main text of web pages by two-pass block classification (based on Pomikálek, 2011).

The first pass classifies each block by its length, link density and stop-word density. The second
reclassifies uncertain blocks from their nearest good or bad neighbours. Markup is only a supporting
signal: boilerplate elements are rejected outright, and blocks inside a marked-up article need no
stop words, which preserves tables, verse and text in other languages.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import DataFrame

from breachlake.llm.html_blocks import Block, ElementKind, extract_blocks
from breachlake.llm.support import apply_batched_udf, to_utf8

# The most common function words in English, Spanish, French and German.
STOP_WORDS = frozenset("""
    a about all an and are as at be been but by can for from had has have he her his i if in is it
    its more not of on one or our she so than that the their there they this to was we were what
    when which who will with would you
    al como con de del el en es la las lo los más no para pero por que se su sus un una y
    au aux avec ce dans des du elle est et il le les mais ne nous ou par pas plus pour qui sont sur
    une à
    aber als auch auf aus bei das dem den der die ein eine einen er für hat im ist mit nach nicht
    sich sie sind und von wie wird zu
    """.split())


class Label(Enum):
    GOOD = auto()
    BAD = auto()
    NEAR_GOOD = auto()
    SHORT = auto()


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for block classification.

    Lengths are in characters; densities are fractions of a block's characters or words.
    """

    stop_words: frozenset[str] = STOP_WORDS
    short_length: int = 70
    long_length: int = 200
    some_stop_words: float = 0.1
    many_stop_words: float = 0.2
    max_link_density: float = 0.3
    max_article_link_density: float = 0.7

    def main_text(self, html: bytes) -> str:
        """Return the text of the ``GOOD`` blocks in a UTF-8 page, one per line."""
        blocks = extract_blocks(html.decode(errors="replace"))
        labels = _reclassify_by_context(blocks, self._first_pass(blocks))
        return "\n".join(
            block.text for block, label in zip(blocks, labels) if label is Label.GOOD
        )

    def _first_pass(self, blocks: list[Block]) -> list[Label]:
        labels = [self._label(block, in_article=False) for block in blocks]
        prose_blocks = [
            b
            for b, label in zip(blocks, labels)
            if label in (Label.GOOD, Label.NEAR_GOOD)
        ]
        region = _find_article_region(blocks, prose_blocks)
        article_indices = {i for i, block in enumerate(blocks) if block.within & region}
        has_title = any(ElementKind.TITLE in blocks[i].within for i in article_indices)
        for i, block in enumerate(blocks):
            if i in article_indices:
                labels[i] = self._label(block, in_article=True)
            elif article_indices and labels[i] is not Label.BAD:
                is_unrelated_heading = has_title and ElementKind.HEADING in block.within
                labels[i] = Label.BAD if is_unrelated_heading else Label.SHORT
        if Label.GOOD in labels:
            return labels
        # Fall back to NEAR_GOOD blocks when the page has no long paragraph labelled GOOD.
        return [Label.GOOD if label is Label.NEAR_GOOD else label for label in labels]

    def _label(self, block: Block, in_article: bool) -> Label:
        length = len(block.text)
        link_threshold = (
            self.max_article_link_density if in_article else self.max_link_density
        )
        is_title = in_article and ElementKind.HEADING in block.within
        if _is_boilerplate(block) or (
            block.linked_chars > link_threshold * length and not is_title
        ):
            return Label.BAD
        if in_article:
            return Label.GOOD if length >= self.short_length else Label.NEAR_GOOD
        if length < self.short_length:
            return Label.SHORT
        words = block.text.lower().split()
        stop_word_density = sum(
            word.strip(".,;:!?") in self.stop_words for word in words
        ) / len(words)
        if stop_word_density >= self.many_stop_words and length > self.long_length:
            return Label.GOOD
        if "©" in block.text:
            return Label.BAD
        if stop_word_density >= self.some_stop_words:
            return Label.NEAR_GOOD
        return Label.BAD if length > self.long_length else Label.SHORT


def extract_main_text(
    pages_df: DataFrame, rules: BlockRules = BlockRules()
) -> DataFrame:
    """Replace ``html`` with ``text``, the page's main content without boilerplate or markup.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Null, empty or boilerplate-only pages yield an empty string.
    Malformed HTML is parsed on a best-effort basis, and long pages are never truncated. Rows are
    processed independently, so duplicates are kept, there is no shuffle, and empty input yields
    no rows.
    """
    text = apply_batched_udf(rules.main_text, "string", to_utf8("html"))
    return pages_df.withColumn("text", text).drop("html")


def _is_boilerplate(block: Block) -> bool:
    """Check for boilerplate, including forms and headers (except an article's own title)."""
    in_content = block.within & (ElementKind.ARTICLE | ElementKind.MAIN)
    if ElementKind.HEADER in block.within and not (
        in_content and ElementKind.HEADING in block.within
    ):
        return True
    return bool(block.within & (ElementKind.FURNITURE | ElementKind.FORM))


def _find_article_region(blocks: list[Block], prose_blocks: list[Block]) -> ElementKind:
    """Return the narrowest non-empty content region with at least a third of the page's prose."""
    for region in (ElementKind.ARTICLE, ElementKind.MAIN):
        region_chars = sum(
            len(block.text) for block in prose_blocks if region in block.within
        )
        has_text = any(
            region in block.within and not _is_boilerplate(block) for block in blocks
        )
        if has_text and 3 * region_chars >= sum(
            len(block.text) for block in prose_blocks
        ):
            return region
    return ElementKind.NOTHING


def _reclassify_by_context(blocks: list[Block], labels: list[Label]) -> list[Label]:
    """Reclassify blocks by their neighbours (second pass), skipping boilerplate such as ads.

    A ``NEAR_GOOD`` block needs a ``GOOD`` neighbour on either side, and a short heading needs one
    below. The remaining ``SHORT`` blocks then need one on both sides.
    """
    labels = [
        None if _is_boilerplate(block) else label
        for block, label in zip(blocks, labels)
    ]
    for i, (good_above, good_below) in enumerate(_flag_good_neighbours(labels)):
        is_heading = (
            labels[i] is Label.SHORT and ElementKind.HEADING in blocks[i].within
        )
        if (labels[i] is Label.NEAR_GOOD and (good_above or good_below)) or (
            is_heading and good_below
        ):
            labels[i] = Label.GOOD
    return [
        (
            Label.GOOD
            if label is Label.GOOD or (label is Label.SHORT and all(neighbour_flags))
            else Label.BAD
        )
        for label, neighbour_flags in zip(labels, _flag_good_neighbours(labels))
    ]


def _flag_good_neighbours(labels: list[Label | None]) -> list[tuple[bool, bool]]:
    """For each block, flag whether the nearest good or bad block above and below is good.

    Page boundaries count as bad.
    """

    def flag_preceding_good(ordered_labels: Iterable[Label | None]) -> list[bool]:
        flags, is_good = [], False
        for label in ordered_labels:
            flags.append(is_good)
            if label in (Label.GOOD, Label.BAD):
                is_good = label is Label.GOOD
        return flags

    return list(
        zip(
            flag_preceding_good(labels), reversed(flag_preceding_good(reversed(labels)))
        )
    )
