"""Column expressions for extracting dropdown options and links from saved HTML.

Saved pages are not well-formed XML, so Spark's `xpath` cannot parse them. The patterns use
possessive quantifiers to avoid backtracking on long pages.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    try_element_at,
)

from quayline.functions.text import strip

_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTES = rf"(?:[^>=]++|=\s*+{_VALUE})*+"
_TAG_NAME_END = r"(?=[\s/>])"

_COMMENT = r"(?s)<!--.*?(?:-->|\z)"
_TAG = rf"<[A-Za-z/!?]{_ATTRIBUTES}>"
_OTHER_ATTRIBUTE = rf"(?!href[\s/>=])[^\s/>=]++(?:\s*+=\s*+{_VALUE})?+[\s/]*+"
_UP_TO_HREF = rf"<a[\s/]++(?:{_OTHER_ATTRIBUTE})*+href"
_HREF = rf"""(?i)\A{_UP_TO_HREF}\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""


def _element_content_pattern(tag: str) -> str:
    """Build a regex for element content up to its end tag, the next such element or end of page."""
    return rf"(?:[^<]++|(?!</?{tag}{_TAG_NAME_END})(?:{_TAG}|<))*+"


def strip_comments(html: Column | str) -> Column:
    """Remove HTML comments from a page."""
    return regexp_replace(html, _COMMENT, "")


def last_select_text(html: Column | str) -> Column:
    """Return the last `select` element's text with tags replaced by newlines, or null if absent."""
    pattern = rf"(?i)<select{_TAG_NAME_END}{_ATTRIBUTES}>({_element_content_pattern('select')})"
    last_select = try_element_at(regexp_extract_all(html, lit(pattern), 1), lit(-1))
    return regexp_replace(last_select, _TAG, "\n")


def anchors(html: Column | str) -> Column:
    """Extract the start tag and content of every `a` element with an `href`, in document order."""
    pattern = rf"(?i){_UP_TO_HREF}{_ATTRIBUTES}>{_element_content_pattern('a')}"
    return regexp_extract_all(html, lit(pattern), 0)


def anchor_href(anchor: Column | str) -> Column:
    """Extract the raw `href` value from an element returned by `anchors`."""
    return regexp_extract(anchor, _HREF, 1)


def anchor_text(anchor: Column | str) -> Column:
    """Extract the trimmed text, without tags, from an element returned by `anchors`."""
    return strip(regexp_replace(anchor, _TAG, ""))
