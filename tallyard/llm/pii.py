"""Mask personally identifiable information (PII) and the terms that could re-identify it.

A term's disclosure risk for an entity is their pointwise mutual information (PMI) in the corpus divided
by the entity's information content. See Sánchez and Batet, "C-sanitized: a privacy model for
document redaction and sanitization" (2016). This module uses only built-in Spark functions.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    printf,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from tallyard.llm.corpus import DOC_KEY, keyed_texts, let, run_steps, join_findings
from tallyard.operators.skew import force_shuffle_join, skew_join
from tallyard.sources.scratch import materialize

TERM_KIND = "term"
REMOVED = "[REMOVED]"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
_MATCHES_TYPE = "array<struct<start:int,end:int,value:string>>"
_SPANS_TYPE = "array<struct<kind:string,start:int,end:int,replacement:string>>"


class Detector(NamedTuple):
    """A regex-based detector for one type of PII entity.

    Matches of ``pattern`` that fail ``is_valid`` are dropped. Matches with the same ``identity`` are
    treated as one entity. Texts that do not match the ``trigger`` pattern are skipped.
    """

    kind: str
    pattern: str
    trigger: str = ""
    is_valid: Callable[[Column], Column] = isnotnull
    identity: Callable[[Column], Column] = lower


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return concat(value, lit(".")).rlike(
        r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){4}$"
    )


def _is_card_number(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    digits = regexp_extract_all(value, lit("[0-9]"), 0)
    checksum = aggregate(
        transform(reverse(digits), apply_luhn_weight), lit(0), lambda acc, x: acc + x
    )
    return when(size(digits).between(13, 19), checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear and
# prevent stack overflows on very long runs of letters or digits.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Detector("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "[0-9]", _is_ipv4_address),
    Detector(
        "card", r"[0-9](?:[ -]?[0-9])++", "[0-9]", _is_card_number, _extract_digits
    ),
    Detector(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+", _is_phone_number, _extract_digits
    ),
)


def by_prefix(term: Column) -> Column:
    """Generalise a term to its first three characters plus ``*``, or null if it has three or fewer."""
    return when(length(term) > 3, concat(substring(term, 1, 3), lit("*")))


def sanitise(
    documents: DataFrame,
    max_disclosure: float = 0.9,
    min_support: int = 2,
    detectors: Sequence[Detector] = DETECTORS,
    generalise: Callable[[Column], Column] = by_prefix,
) -> DataFrame:
    """Mask PII in ``text`` and add ``spans`` (kind, start, end, replacement), ordered by kind and start.

    Offsets are code points in the input, end exclusive. Each detected entity is replaced with its
    kind, such as ``[EMAIL]``. A lowercased term co-occurs with an entity if it appears anywhere in
    the same document. It reveals the entity if they co-occur in at least ``min_support`` documents
    and its disclosure risk, from 0 (independent) to 1 (never occurs without the entity), exceeds
    ``max_disclosure``. In every document that mentions the entity, such a term is replaced with
    ``generalise(term)`` if that is non-null and within the threshold, and is redacted otherwise.

    Documents with no entities, including null texts, are unchanged. Duplicate rows each count in
    the statistics. Spans from different detectors may overlap, in which case the text is masked once.
    """

    def find_spans() -> DataFrame:
        texts = keyed_texts(documents)
        # Drop rows without mentions using explode, since a row filter would scan each text twice.
        mentions = F.filter(
            array(_detect_entities(detectors)), lambda detected: size(detected) > 0
        )
        pii_docs = materialize(texts.withColumn("mentions", explode(mentions)))
        revealing_terms = materialize(
            _find_revealing_terms(
                texts, pii_docs, max_disclosure, min_support, generalise
            )
        )
        pii_docs = pii_docs.join(
            _build_replacements(pii_docs, revealing_terms, generalise), DOC_KEY, "left"
        )
        return pii_docs.select(*DOC_KEY, _redaction_spans().alias("spans")).distinct()

    # Only texts that match a detector's trigger are shuffled for the join with their spans.
    has_trigger = col("text").rlike(
        "|".join(detector.trigger for detector in detectors)
    )
    empty_spans = array().cast(_SPANS_TYPE)
    masked_docs = join_findings(
        documents.filter(has_trigger),
        force_shuffle_join(run_steps(documents.sparkSession, find_spans)),
        lambda findings: {
            "text": when(findings.isNull(), col("text")).otherwise(
                _mask_spans(findings["spans"])
            ),
            "spans": coalesce(findings["spans"], empty_spans),
        },
    )
    skipped_docs = documents.filter(~has_trigger.eqNullSafe(True))
    return masked_docs.union(skipped_docs.withColumn("spans", empty_spans))


def _find_matches(pattern: str, predicate: Callable[[Column], Column]) -> Column:
    """Return the regex matches in ``text`` that satisfy ``predicate``, with their offsets.

    Offsets are a running sum of the lengths of the matches and the gaps between them.
    """

    def accumulate_match(acc: Column, segment: Column) -> Column:
        start = acc["at"] + length(segment["gap"])
        end = start + length(segment["value"])
        appended = concat(
            acc["found"],
            array(struct(start, end, segment["value"])).cast(_MATCHES_TYPE),
        )
        matches = when(predicate(segment["value"]), appended).otherwise(acc["found"])
        return struct(end.alias("at"), matches.alias("found"))

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(split("text", pattern), 1, size(values))
        segments = zip_with(
            gaps,
            values,
            lambda gap, value: struct(gap.alias("gap"), value.alias("value")),
        )
        initial_state = struct(
            lit(0).alias("at"), array().cast(_MATCHES_TYPE).alias("found")
        )
        return aggregate(segments, initial_state, accumulate_match)["found"]

    return let(regexp_extract_all("text", lit(pattern), 0), locate_matches)


def _detect_entities(detectors: Sequence[Detector]) -> Column:
    """Return the ``kind``, ``start``, ``end`` and ``entity`` hash of each entity mention in ``text``."""

    def detect(detector: Detector) -> Column:
        def to_mention(match: Column) -> Column:
            kind = lit(detector.kind)
            entity_hash = xxhash64(kind, detector.identity(match["value"])).cast(
                "string"
            )
            return (
                match.dropFields("value")
                .withField("kind", kind)
                .withField("entity", entity_hash)
            )

        mentions = transform(
            _find_matches(detector.pattern, detector.is_valid), to_mention
        )
        return when(col("text").rlike(detector.trigger), mentions).otherwise(array())

    return concat(*map(detect, detectors))


def _extract_terms(text: Column) -> Column:
    raw_terms = array_distinct(regexp_extract_all(text, lit(_TERM_PATTERN), 0))
    return array_distinct(transform(raw_terms, lambda term: lower(term)))


def _find_revealing_terms(
    texts: DataFrame,
    pii_docs: DataFrame,
    max_disclosure: float,
    min_support: int,
    generalise: Callable[[Column], Column],
) -> DataFrame:
    """Return the (``entity``, ``term``) pairs above ``max_disclosure``, including generalised terms."""

    def add_generalised_terms(terms: Column) -> Column:
        generalised = transform(terms, lambda term: generalise(term))
        return array_union(terms, array_compact(generalised))

    def count_documents_by(df: DataFrame, key_expr: Column, key_name: str) -> DataFrame:
        doc_counts = (
            df.select(key_expr)
            .groupBy(key_name)
            .agg(count("*").alias(f"with_{key_name}"))
        )
        return materialize(doc_counts.filter(col(f"with_{key_name}") >= min_support))

    information_content = log(texts.count() / col("with_entity"))

    def exceeds_max_disclosure(joint_count: Column) -> Column:
        pmi = information_content + log(joint_count / col("with_term"))
        # An entity mentioned in every document has zero information content, so nothing is disclosed.
        return try_divide(pmi, information_content) > max_disclosure

    entity = explode(array_distinct("mentions.entity")).alias("entity")
    entity_counts = count_documents_by(pii_docs, entity, "entity")
    entities = materialize(
        skew_join(
            pii_docs.select(*DOC_KEY, entity), entity_counts, ["entity"]
        ).distinct()
    )

    # Keep duplicate rows on this side of the join only, so each counts once per entity-term pair.
    term = explode(let(_extract_terms(col("text")), add_generalised_terms)).alias(
        "term"
    )
    terms = materialize(
        pii_docs.join(force_shuffle_join(entities), DOC_KEY, "left_semi").select(
            *DOC_KEY, term
        )
    )
    terms = skew_join(terms, count_documents_by(texts, term, "term"), ["term"])

    # Prune early: most terms are too common to reveal an entity even if they occur in all its documents.
    pairs = terms.join(force_shuffle_join(entities), DOC_KEY)
    pairs = pairs.filter(exceeds_max_disclosure(least("with_entity", "with_term")))
    pair_counts = pairs.groupBy("entity", "term", "with_entity", "with_term").count()
    cooccurrences = col("count")
    return pair_counts.filter(
        (cooccurrences >= min_support) & exceeds_max_disclosure(cooccurrences)
    ).select("entity", "term")


def _build_replacements(
    pii_docs: DataFrame,
    revealing_terms: DataFrame,
    generalise: Callable[[Column], Column],
) -> DataFrame:
    """Build a per-document ``replacements`` map from each revealing term to its replacement."""
    unsafe_generalisations = revealing_terms.toDF("entity", "general").withColumn(
        "telling", lit(True)
    )
    rules = revealing_terms.withColumn("general", generalise(col("term")))
    rules = materialize(
        rules.join(unsafe_generalisations, ["entity", "general"], "left")
    )

    terms = pii_docs.select(
        *DOC_KEY, explode(_extract_terms(col("text"))).alias("term")
    )
    entities = pii_docs.select(*DOC_KEY, explode("mentions.entity").alias("entity"))
    matched_rules = (
        terms.join(rules.hint("shuffle_hash"), "term")
        .join(force_shuffle_join(entities), [*DOC_KEY, "entity"], "left_semi")
        .groupBy(*DOC_KEY, "term", "general")
        .agg(bool_or("telling").alias("telling"))
    )
    replacement = coalesce(when(col("telling").isNull(), col("general")), lit(REMOVED))
    entries = collect_list(struct("term", replacement))
    return materialize(
        matched_rules.groupBy(*DOC_KEY).agg(
            map_from_entries(entries).alias("replacements")
        )
    )


def _redaction_spans() -> Column:
    def build_span(kind: Column, match: Column, replacement: Column) -> Column:
        return struct(kind, match["start"], match["end"], replacement)

    def get_replacement(term: Column) -> Column:
        return try_element_at("replacements", lower(term))

    def is_outside_entities(term: Column) -> Column:
        start, end = term["start"], term["end"]
        return forall(
            "mentions",
            lambda mention: (mention["end"] <= start) | (mention["start"] >= end),
        )

    entity_spans = transform(
        "mentions",
        lambda mention: build_span(
            mention["kind"], mention, printf(lit("[%S]"), mention["kind"])
        ),
    )
    term_spans = transform(
        F.filter(
            _find_matches(
                _TERM_PATTERN, lambda term: get_replacement(term).isNotNull()
            ),
            is_outside_entities,
        ),
        lambda term: build_span(lit(TERM_KIND), term, get_replacement(term["value"])),
    )
    term_spans = when(
        col("replacements").isNotNull(), term_spans.cast(_SPANS_TYPE)
    ).otherwise(array())
    return concat(entity_spans.cast(_SPANS_TYPE), term_spans)


def _mask_spans(spans: Column) -> Column:
    def apply_span(acc: Column, span: Column) -> Column:
        preceding_text = substring("text", acc["at"] + 1, span["start"] - acc["at"])
        masked_text = concat(acc["text"], preceding_text, span["replacement"])
        return struct(
            greatest(acc["at"], span["end"]).alias("at"),
            when(span["start"] >= acc["at"], masked_text)
            .otherwise(acc["text"])
            .alias("text"),
        )

    def to_sortable_span(span: Column) -> Column:
        return struct(
            *(span[name].alias(name) for name in ("start", "end", "replacement"))
        )

    return aggregate(
        sort_array(transform(spans, to_sortable_span)),
        struct(lit(0).alias("at"), lit("").alias("text")),
        apply_span,
        lambda acc: concat(acc["text"], substr("text", acc["at"] + 1)),
    )
