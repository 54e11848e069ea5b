"""Secret detection and redaction with a trigram inverted index, using only built-in DataFrame functions.

Each rule's regular expression is compiled to a Boolean trigram query. Intersections and unions of the index's posting
lists give the rule's candidate documents, and the regex runs only on those. A rule with no required trigrams runs on
every text. The index is sharded by document, which keeps posting lists short even for common trigrams.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.cluster import hash_bucket, group_count
from quoteloom.llm.corpus import (
    KEY_COLUMNS,
    restore_source_columns,
    source_column,
    select_texts,
    with_source_columns,
)
from quoteloom.llm.trigram_query import (
    MATCH_ALL,
    AllOf,
    Query,
    build_trigram_query,
    collect_trigrams,
)
from quoteloom.runtime import Limit, evaluate_once

SHARD_DOCUMENTS = Limit("spark.quoteloom.llm.shardDocuments", 256)
PLACEHOLDER = "[REDACTED]"

_TILE_BYTES = 256
_FINDINGS = "array<struct<start: bigint, rule: int, end: bigint, secret_start: bigint, kind: string>>"


@dataclass(frozen=True)
class Rule:
    """A secret detection rule. ``pattern`` is a Java regular expression that must not match the empty string.

    The secret is the capture group ``group``, which must end where the match ends. A match whose secret is shorter
    than ``min_length`` characters is discarded, and the search resumes after it.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# Credentials in standard formats (PEM, JWT, HTTP bearer tokens, URLs) and tokens with a well-known prefix.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{0,40}-----)?",
    ),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)(?<!\w)bearer ([A-Za-z0-9._~+/=-]{20,})", 1),
    Rule("url_password", r"://[^\s:/@]{1,64}:([^\s/@\[\]]{1,128})(?=@)", 1),
    Rule(
        "prefixed_token", r"(?<!\w)(?:gh[pousr]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]{20,}"
    ),
)


def _posting_id() -> Column:
    """Return a row's ID in the index. Hash collisions are harmless: they only produce extra candidates."""
    return F.xxhash64(*KEY_COLUMNS)


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build a case-insensitive inverted index with one ``postings`` list per document ``shard`` and ``trigram``.

    By default every ASCII trigram is indexed, which is worthwhile if the index is persisted and reused across rule sets.
    Texts are first split into overlapping chunks, so extracting a trigram never takes time linear in the text length.
    """
    num_shards = group_count(docs.count(), SHARD_DOCUMENTS.of(docs.sparkSession))
    df = select_texts(docs).select(
        _posting_id().alias("posting"), F.lower("text").cast("binary").alias("tile")
    )
    for width in (_TILE_BYTES**2, _TILE_BYTES, 1):
        starts = F.sequence(
            F.lit(1), F.greatest(F.length("tile") - 2, F.lit(1)), F.lit(width)
        )
        df = df.select("posting", "tile", F.explode(starts).alias("start"))
        df = df.select(
            "posting",
            F.substring("tile", F.col("start"), F.lit(width + 2)).alias("tile"),
        )
    df = df.select("posting", F.col("tile").cast("string").alias("trigram"))
    trigram_filter = (
        F.col("trigram").rlike(r"\p{ASCII}{3}")
        if trigrams is None
        else F.col("trigram").isin(sorted(trigrams))
    )
    by_shard = (
        df.where(trigram_filter)
        .distinct()
        .groupBy(hash_bucket(num_shards, "posting").alias("shard"), "trigram")
    )
    return by_shard.agg(F.collect_list("posting").alias("postings"))


def _matching_postings(query: Query, postings_by_trigram: Column) -> Column:
    """Return the postings that match a query, given a map from trigrams to posting lists."""
    if isinstance(query, str):
        return F.coalesce(
            F.try_element_at(postings_by_trigram, F.lit(query)),
            F.array().cast("array<bigint>"),
        )
    posting_lists = [
        _matching_postings(part, postings_by_trigram)
        for part in sorted(query.parts, key=lambda part: sorted(collect_trigrams(part)))
    ]
    return reduce(
        F.array_intersect if isinstance(query, AllOf) else F.array_union, posting_lists
    )


def find_candidates(index: DataFrame, queries: dict[int, Query]) -> DataFrame:
    """Return each ``posting`` that matches at least one query, with the keys of the matching queries in ``rules``."""
    postings_by_trigram = F.map_from_entries(
        F.collect_list(F.struct("trigram", "postings"))
    ).alias("lists")
    rule_postings = [
        F.struct(
            F.lit(rule_id).alias("rule"),
            _matching_postings(query, F.col("lists")).alias("postings"),
        )
        for rule_id, query in queries.items()
    ]
    index = index.where(
        F.col("trigram").isin(sorted(collect_trigrams(*queries.values())))
    )
    candidates = (
        index.groupBy("shard")
        .agg(postings_by_trigram)
        .select(F.inline(F.array(*rule_postings)))
    )
    candidates = candidates.select("rule", F.explode("postings").alias("posting"))
    return candidates.groupBy("posting").agg(F.collect_list("rule").alias("rules"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once no matter how often a lambda references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-empty array.

    Uses stride doubling, because appending to an accumulator array would copy it for every element.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc, lambda x, i: F.coalesce(combine(x, F.get(acc, i - stride)), x)
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(values)).cast("int")), values, scan_step
    )


def _find_rule_matches(text: Column, rule: Rule, rule_id: int) -> Column:
    """Return a rule's leftmost non-overlapping matches. Offsets are cumulative sums of the gap and match lengths."""
    pattern = F.lit(rule.pattern)

    def get_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda string: F.length(string).cast("long"))

    def build_finding(match: Column, end: Column) -> Column:
        finding = F.struct(
            end - match["whole"],
            F.lit(rule_id),
            end,
            end - match["secret"],
            F.lit(rule.kind),
        )
        return F.when(match["secret"] >= rule.min_length, finding)

    def locate_matches(match_lengths: Column) -> Column:
        secret_lengths = get_lengths(F.regexp_extract_all(text, pattern, rule.group))
        matches = F.zip_with(
            match_lengths,
            secret_lengths,
            lambda a, b: F.struct(a.alias("whole"), b.alias("secret")),
        )
        offset_deltas = F.zip_with(
            get_lengths(F.split(text, rule.pattern)),
            match_lengths,
            lambda gap, match: gap + match,
        )
        findings = F.zip_with(
            matches,
            _let(
                offset_deltas, lambda deltas: _prefix_scan(deltas, lambda a, b: a + b)
            ),
            build_finding,
        )
        return F.when(
            F.size(match_lengths) > 0, F.array_compact(findings).cast(_FINDINGS)
        )

    return _let(get_lengths(F.regexp_extract_all(text, pattern, 0)), locate_matches)


def _with_findings(
    docs: DataFrame, rules: Sequence[Rule], index: DataFrame | None = None
) -> DataFrame:
    """Return ``with_source_columns(docs)`` with a ``findings`` column added."""
    queries = {
        i: query
        for i, rule in enumerate(rules)
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    df = with_source_columns(docs)
    if queries:
        index = (
            build_trigram_index(docs, collect_trigrams(*queries.values()))
            if index is None
            else index
        )
        df = df.withColumn("posting", _posting_id()).join(
            find_candidates(index, queries), "posting", "left"
        )
    text = F.coalesce(F.col(source_column(docs, "text")).cast("string"), F.lit(""))
    empty_findings = F.array().cast(_FINDINGS)
    rule_findings = [empty_findings]
    for rule_id, rule in enumerate(rules):
        is_candidate = (
            F.array_contains("rules", rule_id) if rule_id in queries else F.lit(True)
        )
        rule_findings.append(
            F.coalesce(
                F.when(is_candidate, _find_rule_matches(text, rule, rule_id)),
                empty_findings,
            )
        )
    return evaluate_once(
        df, df.columns, findings=F.sort_array(F.concat(*rule_findings))
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, sorted by start offset and then rule order; empty for null text.

    A finding contains the ``kind`` and index of its ``rule``, the ``start`` and exclusive ``end`` of the match, and
    ``secret_start``. Offsets are in code points. Findings from different rules may overlap.

    ``index`` is a persisted result of :func:`build_trigram_index` for these documents. If omitted, an index is built
    for just the rules' trigrams.
    """
    return _with_findings(docs, rules, index).select("doc_id", "findings")


def _redact_text(text: Column, findings: Column, placeholder: str) -> Column:
    """Replace each secret with the placeholder, merging overlapping or adjacent secrets.

    The text between secrets is sliced from UTF-32, whose fixed width avoids scanning from the start for every offset.
    """

    def find_gaps(secrets: Column) -> Column:
        gap_ends = F.array_append(
            F.transform(secrets, lambda secret: secret[0]), F.length(text).cast("long")
        )
        running_max_ends = _prefix_scan(
            F.transform(secrets, lambda secret: secret[1]), F.greatest
        )
        gaps = F.zip_with(
            F.array_prepend(running_max_ends, F.lit(0).cast("long")),
            gap_ends,
            lambda a, b: F.array(a, b - a),
        )
        return F.filter(
            gaps, lambda gap, i: (gap[1] > 0) | (i == 0) | (i == F.size(secrets))
        )

    def decode_gap(utf32: Column, gap: Column) -> Column:
        return F.decode(
            F.concat(
                F.lit(codecs.BOM_UTF32_BE),
                F.substring(utf32, 4 * gap[0] + 1, 4 * gap[1]),
            ),
            "UTF-32",
        )

    secret_spans = F.sort_array(
        F.transform(
            findings, lambda finding: F.array(finding["secret_start"], finding["end"])
        )
    )
    encoded = F.encode(F.make_valid_utf8(text), "UTF-32")
    segments = _let(
        encoded,
        lambda utf32: F.transform(
            _let(secret_spans, find_gaps), lambda gap: decode_gap(utf32, gap)
        ),
    )
    return F.array_join(segments, placeholder)


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    placeholder: str = PLACEHOLDER,
    length_column: str | None = None,
) -> DataFrame:
    """Return ``docs`` with every secret in ``text`` redacted. Rows with no secrets or null text are unchanged.

    If ``length_column`` exists in ``docs``, it is updated to the new length in code points for the redacted rows.
    """
    text_col = source_column(docs, "text")
    has_secret = F.size("findings") > 0
    original_text = F.col(text_col).cast("string")
    df = _with_findings(docs, rules)
    df = df.withColumn(
        text_col,
        F.when(
            has_secret, _redact_text(original_text, F.col("findings"), placeholder)
        ).otherwise(original_text),
    )
    if length_column in docs.columns:
        source_length_col = source_column(docs, length_column)
        df = df.withColumn(
            source_length_col,
            F.when(has_secret, F.length(text_col)).otherwise(F.col(source_length_col)),
        )
    return restore_source_columns(df, docs)
