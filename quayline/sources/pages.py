"""Extract year options and archive links from saved download pages.

`pages_df` has `page_id` and `html`. Pages are parsed in the scan stage, without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    explode,
    lit,
    lower,
    posexplode,
    regexp_extract,
    right,
    transform,
    when,
)

from quayline.functions import html
from quayline.functions.text import split_list
from quayline.functions.values import parse_year

YEARS_TO_FETCH = 2

# The publisher's link text for a yearly archive, and the length of `YYYY.zip`.
ARCHIVE_LABEL = "clique aqui."
_FILE_NAME_LENGTH = 8


def extract_year_options(pages_df: DataFrame, years: int = YEARS_TO_FETCH) -> DataFrame:
    """Return each page's year options in document order, flagging the first `years` as `chosen`."""
    year_options = posexplode(_extract_menu_years(html.strip_comments("html")))
    return pages_df.select("page_id", year_options).select(
        "page_id",
        (col("pos") + 1).alias("token_no"),
        col("col").alias("token_text"),
        (col("pos") < years).alias("chosen"),
    )


def links(pages_df: DataFrame) -> DataFrame:
    """Return each page's links in document order, with `archive_year` set for archive links."""
    anchors_df = pages_df.select(
        "page_id", posexplode(html.anchors(html.strip_comments("html")))
    )
    links_df = anchors_df.select(
        "page_id",
        (col("pos") + 1).alias("link_no"),
        html.anchor_href("col").alias("href"),
        html.anchor_text("col").alias("link_text"),
    )
    year = parse_year(regexp_extract("href", r"txt/([0-9]{4})[.]zip\z", 1))
    return links_df.withColumn(
        "archive_year", when(_is_archive_label("link_text"), year)
    )


def build_manifest(
    pages_df: DataFrame, years: int = YEARS_TO_FETCH, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the first archive link for each of the first `years` year options on every page.

    The result has `page_id`, the page columns listed in `keep`, `ano`, `archive_url` (unresolved)
    and `file_name`. Options with no matching link are dropped.
    """
    zip_anchors = F.filter(
        html.anchors("visible"), lambda anchor: anchor.contains(".zip")
    )
    archive_anchors = F.filter(
        zip_anchors, lambda anchor: _is_archive_label(html.anchor_text(anchor))
    )
    parsed_df = pages_df.withColumn("visible", html.strip_comments("html")).select(
        "page_id",
        *keep,
        _extract_menu_years("visible").alias("offered"),
        transform(archive_anchors, html.anchor_href).alias("hrefs"),
    )
    url_suffix = concat(lit("txt/"), "ano", lit(".zip"))
    first_match = F.slice(
        F.filter("hrefs", lambda href: href.endswith(url_suffix)), 1, 1
    )
    return (
        parsed_df.withColumn(
            "ano", explode(array_distinct(F.slice("offered", 1, years)))
        )
        .select("page_id", *keep, "ano", explode(first_match).alias("archive_url"))
        .withColumn("file_name", right("archive_url", lit(_FILE_NAME_LENGTH)))
    )


def _extract_menu_years(visible_html: Column | str) -> Column:
    return split_list(html.last_select_text(visible_html))


def _is_archive_label(text: Column | str) -> Column:
    return lower(text) == ARCHIVE_LABEL
