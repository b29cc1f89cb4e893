"""Detect leaked credentials, whose components are often harmless in isolation. Uses only built-in Spark functions.

Each match has one of three roles: identifier, secret or endpoint. Strong matches are always reported. A weak match,
such as a short password or a hostname, is reported only if a complementary match occurs anywhere in the same scope:
a secret requires an identifier or endpoint, and an identifier or endpoint requires a secret.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tillhouse.scratch import stage

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPattern:
    """Detection rule for a credential component, using leftmost non-overlapping regex matches.

    Attributes:
        name: Label reported as the ``kind`` of each span.
        role: Role of the component: identifier, secret or endpoint.
        pattern: A Java regular expression.
        hints: Substrings used to prefilter texts before the regex search. If given, every match must contain one.
        check: Optional validation regex. Matches that fail it are dropped.
    """

    name: str
    role: str
    pattern: str
    hints: tuple[str, ...] = ()
    check: str | None = None


_IS = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = "[A-Za-z0-9+/_.=-]"
_ASSIGNED = (":", "=")

STRONG_KINDS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_IS}{_VALUE}+",
        _ASSIGNED,
        check=rf"^[A-Za-z_]+{_IS}{_VALUE}{{12}}",
    ),
    CredentialPattern("access", IDENTIFIER, "AKIA[A-Z0-9]{14,}", ("AKIA",)),
    CredentialPattern("hex", SECRET, "[0-9a-f]{16,}"),
)
WEAK_KINDS = (
    CredentialPattern(
        "weak_password",
        SECRET,
        rf"""(?i:pass(?:word|wd|phrase)?|pwd|secret(?:_access)?(?:_key)?|token|api_?key){_IS}[^\s"',;]{{4,}}""",
        _ASSIGNED,
    ),
    CredentialPattern(
        "url_password", SECRET, r"://[^\s/:@]++:[^\s/@]++(?=@)", ("://",)
    ),
    CredentialPattern(
        "opaque_key",
        SECRET,
        "(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}+={0,2}",
        check="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    CredentialPattern(
        "login",
        IDENTIFIER,
        rf"(?i:user(?:_?name|_?id)?|login|(?:client|account|key)_?id){_IS}[A-Za-z0-9_.@-]{{3,}}",
        _ASSIGNED,
    ),
    CredentialPattern(
        "url",
        ENDPOINT,
        r"(?<![a-z0-9+])[a-z0-9+]++://(?:[^\s/@]++@)?[A-Za-z0-9.-]+(?::[0-9]+)?",
        ("://",),
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        rf"(?i:host(?:name)?|server|endpoint){_IS}[A-Za-z0-9.-]{{3,}}+(?!://)",
        _ASSIGNED,
    ),
)
# A blank line or a [section] header starts a new scope.
_SCOPE_BREAK = CredentialPattern("break", "none", r"\n[\x20\t\r]*+(?=\n|\[[^\]\n]++\])")

_KINDS = (*STRONG_KINDS, *WEAK_KINDS, _SCOPE_BREAK)
_MATCHES = "array<struct<kind int, step int, length int, passed boolean>>"
_BIN_WIDTH = 401


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and credential ``spans`` for every row, including rows with null or duplicate ids.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``role``, and a ``linked`` flag
    that is true if a complementary match occurs anywhere in its scope. Weak matches that overlap a strong match
    with the same role are suppressed. Spans are sorted by start, then by pattern definition order. Null or empty
    ``text`` produces no spans. Other columns are ignored, and secret values are never written out.
    """
    scanned = stage(_scan_patterns(docs))
    matches = _link_parts(stage(_explode_matches(scanned)))
    findings = matches.filter(
        (col("kind") < len(STRONG_KINDS)) | (col("linked") & ~col("covered"))
    )
    sorted_spans = array_sort(
        collect_list(struct("start", "kind", "end", "role", "linked"))
    )
    labels = lit([kind.name for kind in _KINDS])
    labeled_spans = transform(
        sorted_spans,
        lambda span: struct(
            labels[span["kind"]].alias("kind"),
            *(span[name].alias(name) for name in ("start", "end", "role", "linked")),
        ),
    )
    spans = findings.groupBy("row").agg(labeled_spans.alias("spans"))
    return scanned.join(spans, "row", "left").select(
        "doc_id", coalesce("spans", array()).alias("spans")
    )


def _scan_patterns(docs: DataFrame) -> DataFrame:
    """Collect each row's ``matches``, ordered by kind. ``step`` is the end offset, delta-encoded within each kind."""
    text = col("text")

    def extract_matches(kind: CredentialPattern, should_scan: Column) -> Column:
        return when(should_scan, regexp_extract_all(text, lit(kind.pattern), 0)).alias(
            kind.name
        )

    def passes_prefilter(kind: CredentialPattern) -> Column:
        return reduce(operator.or_, map(text.contains, kind.hints), lit(not kind.hints))

    def encode_matches(kind: CredentialPattern) -> Column:
        def encode_match(match: Column, gap: Column) -> Column:
            is_valid = match.rlike(kind.check) if kind.check else lit(True)
            return struct(
                lit(_KINDS.index(kind)),
                length(gap) + length(match),
                length(match),
                is_valid,
            )

        gaps = F.slice(split(text, kind.pattern), 1, size(kind.name))
        encoded = zip_with(kind.name, gaps, encode_match).cast(_MATCHES)
        return when(size(kind.name) > 0, encoded).otherwise(array())

    kinds = (*STRONG_KINDS, *WEAK_KINDS)
    extracted = docs.select(
        "doc_id",
        "text",
        *(extract_matches(kind, passes_prefilter(kind)) for kind in kinds),
    )
    has_match = reduce(operator.or_, (size(kind.name) > 0 for kind in kinds))
    return extracted.select("*", extract_matches(_SCOPE_BREAK, has_match)).select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        concat(*map(encode_matches, _KINDS)).alias("matches"),
    )


def _explode_matches(scanned: DataFrame) -> DataFrame:
    """Return one row per valid match, with its offsets, role and scope index within the document."""
    matches = (
        scanned.select("row", posexplode("matches"))
        .select("row", "pos", "col.*")
        .repartition("row")
    )
    with_end = matches.withColumn(
        "end", F.sum("step").over(Window.partitionBy("row", "kind").orderBy("pos"))
    )
    valid_spans = with_end.filter("passed").withColumn(
        "start", col("end") - col("length")
    )
    is_break = col("kind") == _KINDS.index(_SCOPE_BREAK)
    with_scope = valid_spans.withColumn(
        "scope", count_if(is_break).over(Window.partitionBy("row").orderBy("start"))
    )
    role = lit([kind.role for kind in _KINDS])[col("kind")]
    return with_scope.filter(~is_break).select(
        "row", "scope", "kind", "start", "end", role.alias("role")
    )


def _link_parts(matches: DataFrame) -> DataFrame:
    """Flag matches as ``linked`` (complementary match in scope) and ``covered`` (overlaps a same-role strong match).

    Matches are joined to a per-scope aggregate to avoid a pairwise join in dense scopes. Overlaps are found with an
    interval join, implemented as an equi-join on offset bins. Matches of one kind don't overlap, so bins stay small.
    """
    start = col("start")
    end = col("end")
    role = col("role")
    other = col("other")
    bins = explode(sequence(floor(start / _BIN_WIDTH), floor(end / _BIN_WIDTH))).alias(
        "bin"
    )
    other_matches = matches.select(
        "row", "scope", bins, struct("kind", "start", "end", "role").alias("other")
    )
    # Every match joins to itself, so the inner join drops no rows.
    candidate_pairs = matches.select("*", bins).join(
        other_matches, ["row", "scope", "bin"]
    )
    overlaps = (other["start"] < end) & (other["end"] > start)
    is_covered = (
        (other["kind"] < len(STRONG_KINDS)) & (other["role"] == role) & overlaps
    )
    flagged = candidate_pairs.groupBy(*matches.columns).agg(
        bool_or(is_covered).alias("covered")
    )
    is_linked = bool_or(role == SECRET) & bool_or(role != SECRET)
    return flagged.join(
        matches.groupBy("row", "scope").agg(is_linked.alias("linked")), ["row", "scope"]
    )
