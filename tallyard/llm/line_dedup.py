"""Exact and fuzzy line deduplication using a deletion-neighbourhood join.

Two lines within k edits become equal if at most k characters are deleted from each. See Bocek,
Hunt and Stiller, "Fast similarity search in large dictionaries" (2007). Only built-in Spark
functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    md5,
    monotonically_increasing_id,
    overlay,
    posexplode,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tallyard.llm.corpus import (
    DOC_KEY,
    keyed_texts,
    let,
    numbers,
    run_steps,
    join_findings,
)
from tallyard.operators.skew import skew_join
from tallyard.sources.scratch import materialize

# Hash and compare long lines in chunks so the cost per variant does not grow with line length.
_CHUNK_CHARS = 64


def dedup_lines(
    documents: DataFrame, max_edits: int = 1, fuzzy_from: int = 20
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines`` and ``n_removed`` columns.

    A line is a duplicate if any earlier input line, in the same or an earlier document, is within
    Levenshtein distance ``max_edits``. Lines shorter than ``fuzzy_from`` characters must match
    exactly, since a single edit can change their meaning. Leading and trailing spaces, tabs and
    carriage returns are ignored, and blank lines are always kept. Null text stays null and counts
    as zero lines. A line of n characters generates about n ** ``max_edits`` deletion variants.
    """
    duplicate_lines = run_steps(
        documents.sparkSession,
        lambda: _find_duplicate_lines(keyed_texts(documents), max_edits, fuzzy_from),
    )

    def build_output_columns(findings: Column) -> dict[str, Column]:
        def join_remaining_lines(lines: Column) -> Column:
            kept_indices = array_except(
                numbers(0, size(lines) - 1), findings["numbers"]
            )
            return array_join(transform(kept_indices, lambda index: lines[index]), "\n")

        return {
            "text": when(findings.isNull(), col("text")).otherwise(
                let(_split_lines(), join_remaining_lines)
            ),
            "n_lines": when(col("text") != "", size(_split_lines()))
            .otherwise(0)
            .cast("bigint"),
            "n_removed": coalesce(array_size(findings["numbers"]), lit(0)).cast(
                "bigint"
            ),
        }

    return join_findings(documents, duplicate_lines, build_output_columns)


def _find_duplicate_lines(
    texts: DataFrame, max_edits: int, fuzzy_from: int
) -> DataFrame:
    """Return the line ``numbers`` to remove per document. Text is shuffled only for candidates."""
    line = col("line")
    lines = (
        texts.select(*DOC_KEY, posexplode(_split_lines()).alias("number", "line"))
        .select(
            struct(*DOC_KEY, "number").alias("place"), _trim_line(line).alias("line")
        )
        .withColumn("length", length(line))
    )
    segments = when(col("length") >= max(fuzzy_from, 1), _segment_keys(max_edits))
    digest = when(col("length") > 0, unhex(md5(line)))
    lines = materialize(
        lines.select("place", digest.alias("digest"), segments.alias("segments"))
    )
    lines = lines.dropna(subset="digest")
    distinct_lines = materialize(
        lines.groupBy("digest").agg(
            F.min("place").alias("first"),
            count("*").alias("copies"),
            any_value("segments").alias("segments"),
        )
    )

    duplicates = distinct_lines.filter(col("copies") > 1).select("digest", "first")
    if max_edits:
        near_duplicates = _find_near_duplicates(
            _find_candidate_lines(distinct_lines, texts), max_edits
        )
        duplicates = duplicates.join(
            near_duplicates, "digest", "left_anti"
        ).unionByName(near_duplicates, True)
    to_remove = skew_join(
        lines.select("digest", "place"), materialize(duplicates), ["digest"]
    )
    to_remove = to_remove.filter(~col("place").eqNullSafe(col("first"))).select(
        "place.*"
    )
    return to_remove.groupBy(*DOC_KEY).agg(collect_set("number").alias("numbers"))


def _split_lines() -> Column:
    return split("text", "\n")


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\r"))


def _segment_keys(max_edits: int) -> Column:
    """Build blocking keys such that any two lines within ``max_edits`` share at least one.

    If the shorter line is split into ``max_edits + 1`` segments, at least one appears unchanged in
    the other line, with a shift bounded by the number of edits before and after it.
    """
    keys, num_segments = [], max_edits + 1
    for length_diff in range(num_segments):
        shorter_length = col("length") - length_diff
        segment_length = floor(shorter_length / num_segments).cast("int")
        for index in range(num_segments):
            edits_after = max_edits - index
            for shift in range(
                max(-index, length_diff - edits_after),
                min(index, length_diff + edits_after) + 1,
            ):
                segment = substring(
                    "line", index * segment_length + shift + 1, segment_length
                )
                keys.append(xxhash64(shorter_length, lit(index), segment))
    return array_distinct(array(*keys))


def _find_candidate_lines(distinct_lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct ``line`` sharing a segment with another, with an ``id`` in corpus order.

    Other lines cannot have a near-duplicate, so skipping their variants loses no matches.
    """
    keys = distinct_lines.select("first", explode("segments").alias("segment"))
    shared_keys = materialize(keys.groupBy("segment").count().filter(col("count") > 1))
    positions = keys.join(
        shared_keys.hint("shuffle_hash"), "segment", "left_semi"
    ).select("first.*")
    candidate_docs = materialize(
        positions.groupBy(*DOC_KEY).agg(collect_set("number").alias("numbers"))
    )

    def extract_candidates(lines: Column) -> Column:
        return transform(
            "numbers",
            lambda index: struct(
                index.alias("number"), _trim_line(lines[index]).alias("line")
            ),
        )

    lines = texts.join(candidate_docs.hint("shuffle_hash"), DOC_KEY)
    lines = materialize(
        lines.select(
            *DOC_KEY, inline(let(_split_lines(), extract_candidates))
        ).distinct()
    )
    sorted_lines = lines.orderBy(*DOC_KEY, "number")
    return materialize(
        sorted_lines.select(monotonically_increasing_id().alias("id"), "line")
    )


def _find_near_duplicates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``digest`` of each candidate within ``max_edits`` of an earlier candidate.

    Lines that produce the same variant from the same deletion positions are equivalent as matches,
    so a line is paired only with the earliest of them. Its length thus bounds its number of pairs.
    """
    variants = _deletion_variants(candidates.repartition("id"), max_edits)
    variant_window = Window.partitionBy("variant")
    is_shared = F.min("id").over(variant_window) < F.max("id").over(variant_window)
    variants = materialize(variants.withColumn("shared", is_shared).filter("shared"))
    representatives = variants.groupBy("variant", "gaps").agg(
        F.min("id").alias("earlier")
    )
    pairs = (
        variants.select("variant", "id")
        .distinct()
        .join(representatives.select("variant", "earlier").distinct(), "variant")
        .filter(col("earlier") < col("id"))
        .select("id", "earlier")
    )
    pairs = materialize(pairs.distinct()).join(candidates, "id")
    pairs = pairs.join(candidates.toDF("earlier", "other"), "earlier")
    verified = materialize(
        pairs.filter(_within_edit_distance(col("line"), col("other"), max_edits))
    )
    return verified.select(unhex(md5("line")).alias("digest")).distinct()


def _deletion_variants(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the hashes of each ``variant`` and its deletion positions (``gaps``) per ``id``.

    All deletions but the last are applied to the text. A text's hash is the XOR of its indexed
    chunk hashes, so the last deletion rehashes only one chunk: preceding chunks are unchanged,
    and following chunks come from the text shifted by one character.
    """
    line = col("line")
    position = col("at")
    chunk = col("chunk")
    # Append a sentinel newline that is never deleted, so no chunk can become empty.
    level = candidates.withColumns(
        {"line": concat(line, lit("\n")), "at": lit(0), "gaps": lit(0).cast("bigint")}
    )
    texts = level
    for _ in range(max_edits - 1):
        level = level.withColumn(
            "at", explode(numbers(position, length(line) - 2))
        ).withColumns(
            {
                "line": overlay(line, lit(""), position + 1, 1),
                "gaps": xxhash64("gaps", position),
            }
        )
        texts = texts.unionByName(level)

    original, shifted = col("own"), col("moved")
    texts = texts.withColumns(
        {"own": _split_chunks(line), "moved": _split_chunks(substr(line, lit(2)))}
    )
    texts = texts.withColumns(
        {
            "before": _hash_chunks(original),
            "after": _hash_chunks(shifted),
            "last": length(line) - 2,
        }
    )

    def build_chunk_context(shifted_chunk: Column, index: Column) -> Column:
        other_hashes = concat(
            F.slice("before", 1, index), F.slice("after", index + 2, size(original))
        )
        return struct(
            index.alias("chunk"),
            original[index].alias("own"),
            shifted_chunk.alias("moved"),
            _xor_hashes(other_hashes).alias("others"),
        )

    offset = col("offset")
    first_offset = position - chunk * _CHUNK_CHARS
    last_offset = col("last") - chunk * _CHUNK_CHARS
    offsets = numbers(
        greatest(first_offset, lit(0)), least(last_offset, lit(_CHUNK_CHARS - 1))
    )
    edited_chunk = concat(F.left(original, offset), substr(shifted, offset + 1))
    deletions = (
        texts.select(
            "id", "gaps", "at", "last", inline(transform(shifted, build_chunk_context))
        )
        .withColumn("offset", explode(offsets))
        .select(
            "id",
            xxhash64(chunk, edited_chunk).bitwiseXOR(col("others")).alias("variant"),
            xxhash64("gaps", chunk * _CHUNK_CHARS + offset).alias("gaps"),
        )
    )
    full_line_hash = _xor_hashes(_hash_chunks(_split_chunks(concat(line, lit("\n")))))
    return deletions.union(candidates.select("id", full_line_hash, lit(0)))


def _split_chunks(text: Column) -> Column:
    return regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)


def _hash_chunks(chunks: Column) -> Column:
    return transform(chunks, lambda chunk, index: xxhash64(index, chunk))


def _xor_hashes(hashes: Column) -> Column:
    return aggregate(hashes, lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x))


def _within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check for edit distance <= ``max_edits`` after stripping common prefix and suffix chunks."""

    def strip_prefix_and_reverse(pair: Column) -> Column:
        chunk_matches = zip_with(
            _split_chunks(pair[0]), _split_chunks(pair[1]), lambda a, b: a.eqNullSafe(b)
        )
        start = (
            array_position(array_append(chunk_matches, False), False) - 1
        ) * _CHUNK_CHARS + 1
        return transform(pair, lambda text: reverse(substr(text, start.cast("int"))))

    stripped_pair = let(
        let(array(left, right), strip_prefix_and_reverse), strip_prefix_and_reverse
    )
    return let(
        stripped_pair, lambda pair: levenshtein(pair[0], pair[1], max_edits) >= 0
    )
