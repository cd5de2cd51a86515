"""Detect secrets in text and link related credential components, without Python UDFs.

Base patterns are high confidence and always reported. Weak patterns, such as a short password,
username or server address, are reported only near a complementary match: a secret requires an
identifier or endpoint, and vice versa. Both matches must be in the same scope and at most
`max_distance` code points apart. A blank line or `[section]` header starts a new scope. A URL such
as `scheme://user:password@host` contains all three components.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from quayline.llm.selection import row_key, select_text_columns
from quayline.llm.spans import SPANS_TYPE
from quayline.operators.joins import skew_safe_join
from quayline.storage import materialize

MAX_LINK_DISTANCE = 256


class SecretPattern(NamedTuple):
    """A regex rule whose capture `group` must match at least `min_length` characters.

    The span covers the full match. With `group_only`, it covers just the capture group, which must
    be at the end of the match.
    """

    kind: str
    role: str
    regex: str
    group: int = 0
    min_length: int = 1
    group_only: bool = False


_ASSIGNMENT = r"""["']?\x20*+[:=]\x20*+["']?"""
_KEY_CHARACTER = "[A-Za-z0-9+/]"
_URL_USER = r"""[^\s"',:/?#@]*+"""
_URL_PASSWORD = r"""(?![<$*{])[^\s"',/?#@]++"""
_URL_LOGIN = f"{_URL_USER}:{_URL_PASSWORD}@"
_HOST = r"[A-Za-z0-9.-]++(?::[0-9]++)?"

# Credential patterns. Spans with the same start offset are listed in this order.
BASE_PATTERNS = (
    SecretPattern(
        "assign",
        "secret",
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", "identifier", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "secret", "[0-9a-f]{16,}"),
)
WEAK_SECRETS = (
    SecretPattern(
        "weak_secret",
        "secret",
        rf"""(?i)(?:pass(?:w(?:or)?d|phrase)?|pwd|secret|token|key){_ASSIGNMENT}[^\s"';,<$%{{]{{4,}}""",
    ),
    SecretPattern(
        "bare_key",
        "secret",
        rf"(?<!{_KEY_CHARACTER})(?={_KEY_CHARACTER}{{32}})"
        r"(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])(?=[A-Za-z+/]*+[0-9])"
        rf"{_KEY_CHARACTER}{{32,88}}+(?!{_KEY_CHARACTER})",
    ),
    SecretPattern(
        "url_password",
        "secret",
        f"://{_URL_USER}:({_URL_PASSWORD})(?=@)",
        1,
        group_only=True,
    ),
)
CONTEXT_PATTERNS = (
    SecretPattern(
        "identifier",
        "identifier",
        r"(?i:user(?:_?name|[_ ]?id)?|login|uid"
        r"|(?:client|app|key|tenant)_?id|account_?(?:s?id|name))"
        rf"{_ASSIGNMENT}[A-Za-z0-9._@-]{{2,}}|\b(?:ASIA[A-Z0-9]{{16}}|AC[0-9a-f]{{32}})\b",
    ),
    SecretPattern(
        "endpoint",
        "endpoint",
        rf"(?i)\b[a-z][a-z0-9+]{{1,15}}://(?!{_URL_LOGIN}){_HOST}"
        rf"|(?:host(?:name)?|server|endpoint){_ASSIGNMENT}[a-z0-9.-]++(?!://)(?::[0-9]++)?",
    ),
    SecretPattern(
        "url_user",
        "identifier",
        f"://({_URL_USER})(?=:{_URL_PASSWORD}@)",
        1,
        group_only=True,
    ),
    SecretPattern(
        "url_host", "endpoint", f"://{_URL_LOGIN}({_HOST})", 1, group_only=True
    ),
)
_SCOPE_BREAK = SecretPattern(
    "scope", "scope", r"\n[ \t\r]*+\n|(?m:^\[[^\]\n]{1,80}+\][ \t\r]*+$)"
)

_PATTERNS = (*BASE_PATTERNS, *WEAK_SECRETS, *CONTEXT_PATTERNS, _SCOPE_BREAK)
BASE_KINDS = tuple(pattern.kind for pattern in BASE_PATTERNS)


def find_secrets(docs: DataFrame, max_distance: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Return each row's `doc_id` and `spans`, with spans sorted by start, then pattern order.

    Matches are leftmost and non-overlapping within a kind. Weak matches that overlap a base span of
    the same role are dropped as redundant. Null or empty text has no spans. All rows are returned,
    including those with null or duplicate ids. Only offsets are shuffled, never text.
    """
    docs = select_text_columns(docs)
    matches = materialize(_extract_matches(docs))
    span = struct("start", "pattern", "kind", "end", "base")
    findings = (
        matches.where("base")
        .unionByName(_link_weak_matches(matches, max_distance))
        .groupBy("row_key")
        .agg(sort_array(collect_list(span)).alias("found"))
    )
    spans = transform(
        "found", lambda s: struct(s["kind"], s["start"], s["end"], s["base"])
    )
    return skew_safe_join(
        docs.select("doc_id", row_key()), findings, "row_key", how="left"
    ).select("doc_id", coalesce(spans, array()).cast(SPANS_TYPE).alias("spans"))


def _extract_matches(docs: DataFrame) -> DataFrame:
    """Return one row per valid match, with its offsets and scope index.

    Spark's regex functions do not return the offsets of all matches, so end offsets are computed
    as a running sum of the lengths of the matches and the gaps between them.
    """
    # Prefilter: text without a base match or weak secret cannot produce any findings.
    prefilters = [
        col("text").rlike(pattern.regex) for pattern in (*BASE_PATTERNS, *WEAK_SECRETS)
    ]
    matches = (
        docs.where(greatest(*prefilters))
        .select(
            row_key(),
            posexplode(array(*map(_lengths, _PATTERNS))).alias("pattern", "all"),
        )
        .where(size("all") > 0)
        .distinct()
        .select("row_key", "pattern", posexplode("all").alias("number", "match"))
        .repartition("row_key")
    )
    pattern_window = Window.partitionBy("row_key", "pattern").orderBy("number")
    doc_window = Window.partitionBy("row_key").orderBy("start")
    end = F.sum(col("match.gap") + col("match.length")).over(pattern_window)
    length = when(_pattern_attribute("group_only"), col("match.group")).otherwise(
        col("match.length")
    )
    return (
        matches.withColumn("end", end)
        .where(col("match.group") >= _pattern_attribute("min_length"))
        .select(
            "row_key",
            "pattern",
            _pattern_attribute("kind").alias("kind"),
            _pattern_attribute("role").alias("role"),
            (col("pattern") < len(BASE_PATTERNS)).alias("base"),
            (col("end") - length).alias("start"),
            "end",
        )
        .withColumn("scope", count_if(col("role") == "scope").over(doc_window))
        .where("role <> 'scope'")
    )


def _pattern_attribute(field: str) -> Column:
    return lit([getattr(pattern, field) for pattern in _PATTERNS])[col("pattern")]


def _lengths(pattern: SecretPattern) -> Column:
    """Return each match's `length` and the lengths of its preceding `gap` and capture `group`."""
    regex = lit(pattern.regex)
    groups = regexp_extract_all("text", regex, pattern.group)
    zipped = arrays_zip(
        transform(split("text", pattern.regex), F.length).alias("gap"),
        transform(regexp_extract_all("text", regex, 0), F.length).alias("length"),
        transform(groups, F.length).alias("group"),
    )
    return F.filter(zipped, lambda match: match["length"].isNotNull())


def _link_weak_matches(matches: DataFrame, max_distance: int) -> DataFrame:
    """Return the weak matches that have a complementary match within `max_distance`.

    The range join is implemented as an equi-join on bins of `max_distance` code points. Each bin
    contains a bounded number of matches, so the join output grows linearly with the match count.
    """

    def explode_bins(margin: int) -> Column:
        lower = col("start") - margin
        upper = col("end") + margin
        width = max(max_distance, 1)
        return explode(sequence(floor(lower / width), floor(upper / width))).alias(
            "cell"
        )

    weak_matches = matches.where("NOT base").select("*", explode_bins(max_distance))
    other = struct("role", "base", "start", "end").alias("other")
    gap = greatest(col("other.start") - col("end"), col("start") - col("other.end"))
    is_linked = expr("(role = 'secret') <> (other.role = 'secret')") & gap.between(
        0, max_distance
    )
    is_redundant = expr("other.base AND other.role = role") & (gap < 0)
    return (
        weak_matches.join(
            matches.select("row_key", "scope", explode_bins(0), other),
            ["row_key", "scope", "cell"],
        )
        .where(is_linked | is_redundant)
        .groupBy(*matches.columns)
        .agg(bool_or(is_redundant).alias("is_repeat"))
        .where("NOT is_repeat")
        .drop("is_repeat")
    )
