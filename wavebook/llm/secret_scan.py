"""Detect credentials in text, including multi-part credentials that are only evident from context.

A short password, user name or server address is ordinary text on its own, but together they form a
login. These weak candidates are therefore reported only near a complementary match. Everything
runs in the JVM, and only offsets are shuffled or stored, never the secrets themselves.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavebook.workspace import checkpoint

MAX_GAP = 200

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
BREAK = "break"


class Detector(NamedTuple):
    """A rule that finds leftmost, non-overlapping ``pattern`` matches that also match ``requires``."""

    kind: str
    role: str
    strong: bool
    pattern: str
    requires: str = ""


_ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""
_VALUE_CHAR = "[A-Za-z0-9+/_.=-]"
_WORD_START = "(?i)(?<![a-z])"

# Components of scheme://user:password@host. A one-character lookbehind short-circuits the long one.
_USER, _PASSWORD = r"[\w.%+-]{0,256}", r"""[^\s/?#@"<>]{4,}+"""
_URL_USER = rf"(?<=://)(?=\w){_USER}(?=:{_PASSWORD}@)"
_URL_PASSWORD = f"(?<=:)(?<=://{_USER}:){_PASSWORD}(?=@)"
_URL_HOST = r"(?<=@)(?<=://[^\s/@]{1,512}@)[\w.:-]{3,}"

# Strong matches are always reported. Findings with the same start offset are listed in this order.
DETECTORS = (
    Detector(
        "assign",
        SECRET,
        True,
        f"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}{_VALUE_CHAR}+",
        requires=f"^[A-Za-z_]+{_ASSIGNMENT_PATTERN}{_VALUE_CHAR}{{12}}",
    ),
    Detector("access", IDENTIFIER, True, "AKIA[A-Z0-9]{14,}"),
    Detector("hex", SECRET, True, "[0-9a-f]{16,}"),
    Detector(
        "password",
        SECRET,
        False,
        rf"""{_WORD_START}(?:pass(?:word|wd|phrase)?|pwd|secret|token){_ASSIGNMENT_PATTERN}[^\s"',;]{{4,}}"""
        f"|{_URL_PASSWORD}",
    ),
    Detector(
        "key",
        SECRET,
        False,
        "(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}+={0,2}",
        requires="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    Detector(
        "account",
        IDENTIFIER,
        False,
        rf"{_WORD_START}(?:user|login|account|client|app)(?:[_ ]?(?:name|id))?{_ASSIGNMENT_PATTERN}[\w.@-]{{2,}}"
        f"|{_URL_USER}",
    ),
    Detector(
        "endpoint",
        ENDPOINT,
        False,
        rf"{_WORD_START}(?:[a-z]{{2,12}}://|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?:[a-z]+://)?+)"
        rf"(?!(?<=://){_USER}:{_PASSWORD}@)[\w.:@-]{{3,}}|{_URL_HOST}",
    ),
)
STRONG_KINDS = tuple(detector.kind for detector in DETECTORS if detector.strong)

# A blank line or a section heading such as [staging] starts a new scope.
_SCOPE_BREAK = Detector(BREAK, BREAK, False, r"\n(?=[ \t\r]*\n|\[[\w .-]+\])")
_DOCUMENT_KEY = ["doc_id", "version"]


def find_secrets(docs: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Scan the full text of each document and return one row per finding.

    The output columns are ``doc_id``, ``kind``, ``start``, ``end`` and ``strong``. Offsets are
    zero-based code point indices covering the full match, with ``end`` exclusive. A weak secret
    requires an identifier or endpoint in the same scope and within ``max_gap`` characters; weak
    identifiers and endpoints likewise require a secret. Weak candidates contained in a strong
    finding are suppressed.

    A null or empty text has no findings. Rows with the same id, including null, are scanned
    separately and reported as one document, with findings deduplicated.
    """
    if max_gap < 0:
        raise ValueError("The gap cannot be negative")
    candidates = checkpoint(_find_candidates(docs))
    findings = candidates.filter("strong").unionByName(
        _join_weak_candidates(candidates, max_gap)
    )
    return findings.select("doc_id", "kind", "start", "end", "strong").distinct()


def aggregate_spans(condition: Column) -> Column:
    """Aggregate matching findings into a comma-separated ``kind:start:end`` list, sorted by start."""
    detector_order = F.array_position(
        F.lit([detector.kind for detector in DETECTORS]), F.col("kind")
    )
    span = F.struct(
        "start", detector_order, F.concat_ws(":", "kind", "start", "end").alias("label")
    )
    return F.array_join(
        F.sort_array(F.collect_list(F.when(condition, span)))["label"], ","
    )


def _find_candidates(docs: DataFrame) -> DataFrame:
    """Return all candidates with their offsets and scope, skipping texts that cannot have a finding."""
    text = F.col("text")

    def extract_matches(detector: Detector) -> Column:
        def describe_match(gap: Column, match: Column) -> Column:
            is_accepted = match.rlike(detector.requires).alias("accepted")
            return F.struct(
                F.length(gap).alias("gap"), F.length(match).alias("length"), is_accepted
            )

        gaps = F.split(text, detector.pattern)
        matched_strings = F.regexp_extract_all(text, F.lit(detector.pattern), 0)
        detector_columns = [
            F.lit(getattr(detector, name)).alias(name)
            for name in ("kind", "role", "strong")
        ]
        return F.struct(
            *detector_columns,
            F.zip_with(gaps, matched_strings, describe_match).alias("matches"),
        )

    prefilter_patterns = [d.pattern for d in DETECTORS if d.strong or d.role == SECRET]
    scanned = docs.filter(
        F.array_contains(F.array(*map(text.rlike, prefilter_patterns)), True)
    ).select(
        "doc_id",
        F.xxhash64(text).alias("version"),
        F.inline(F.array(*map(extract_matches, [*DETECTORS, _SCOPE_BREAK]))),
    )
    metadata_columns = [*_DOCUMENT_KEY, "kind", "role", "strong"]
    exploded = scanned.select(
        *metadata_columns, F.posexplode("matches").alias("number", "match")
    )
    matches = (
        exploded.select(*metadata_columns, "number", "match.*")
        .filter("length > 0")
        .distinct()
    )

    # Regex extraction returns no offsets, so derive them from a running sum of gap and match lengths.
    offset_window = Window.partitionBy(*_DOCUMENT_KEY, "kind").orderBy("number")
    scope_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start")
    is_break = F.col("role") == BREAK
    return (
        matches.repartition(*_DOCUMENT_KEY)
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(offset_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("scope", F.count_if(is_break).over(scope_window))
        .filter(F.col("accepted") & ~is_break)
        .select(*metadata_columns, "scope", "start", "end")
    )


def _join_weak_candidates(candidates: DataFrame, max_gap: int) -> DataFrame:
    """Return weak candidates that have a complementary match nearby and are not inside a strong one.

    The interval join is an equi-join on the fixed-width bins that each interval overlaps. A bin
    holds a bounded number of candidates, so the cost is linear even for a document that consists
    entirely of credentials.
    """
    bin_size = max(max_gap, MAX_GAP)

    def explode_into_bins(df: DataFrame, padding: int, alias: str) -> DataFrame:
        bins = F.expr(
            f"sequence((start - {padding}) DIV {bin_size}, (end + {padding}) DIV {bin_size})"
        )
        scope_key = F.struct(*_DOCUMENT_KEY, "scope").alias("place")
        return df.select(
            scope_key, F.struct("*").alias(alias), F.explode(bins).alias("stretch")
        )

    weak_candidates = explode_into_bins(
        candidates.filter("NOT strong"), max_gap, "weak"
    )
    pairs = weak_candidates.join(
        explode_into_bins(candidates, 0, "other"), ["place", "stretch"]
    )
    is_complementary = F.expr(f"(weak.role = '{SECRET}') != (other.role = '{SECRET}')")
    gap = F.expr("greatest(other.start - weak.end, weak.start - other.end)")
    is_contained = F.expr(
        "other.strong AND other.start <= weak.start AND weak.end <= other.end"
    )
    is_linked = F.bool_or(is_complementary & gap.between(0, max_gap)) & ~F.bool_or(
        is_contained
    )
    return (
        pairs.groupBy("weak")
        .agg(is_linked.alias("linked"))
        .filter("linked")
        .select("weak.*")
    )
