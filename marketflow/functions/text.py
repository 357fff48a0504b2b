"""String helpers: whitespace, cell text, percentages, decimals and UTF-8 repair."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it: the White_Space
# property plus the four information separators U+001C..U+001F.
WHITE = r"[\s\x{1C}-\x{1F}]"
# Character references of company names and codes; the ampersand comes last,
# so that an escaped reference is decoded once.
ENTITIES = {
    "&(nbsp|#160|#xA0);": "\u00a0", "&(lt|#60);": "<", "&(gt|#62);": ">", "&(quot|#34);": '"',
    "&(apos|#39|#x27);": "'", "&(amp|#38);": "&",
}
EDGE_WHITE = rf"(?U)^{WHITE}+|{WHITE}+$"


def strip_edges(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, CR, NBSP, ...)."""
    return F.regexp_replace(col, EDGE_WHITE, "")


def cell_text(html_fragment: Column) -> Column:
    """Text nodes of an HTML fragment joined by single spaces, entities decoded, runs collapsed, ends trimmed."""
    no_tags = F.regexp_replace(html_fragment, r"<[^>]*>", " ")
    for entity, character in ENTITIES.items():
        no_tags = F.regexp_replace(no_tags, entity, character)
    collapsed = F.regexp_replace(no_tags, rf"(?U){WHITE}+", " ")
    return strip_edges(collapsed)


def cell_ticker(html_fragment: Column) -> Column:
    """The second space-separated token of a cell's text; null when it has fewer than two."""
    return F.get(F.split(cell_text(html_fragment), " "), 1)


def strip_last_char(col: Column) -> Column:
    """Drop the last character, whatever it is ('12.5%' -> '12.5', '12.5' -> '12.')."""
    return F.left(col, F.length(col) - 1)


def to_decimal4(col: Column) -> Column:
    """Read text as decimal(18,4), rounding half up; null when it doesn't read."""
    return col.try_cast("decimal(18,4)")


def utf8_text(binary: Column) -> Column:
    """Decode bytes as UTF-8, each invalid sequence becoming U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))
