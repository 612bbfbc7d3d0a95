"""Detect benchmark contamination in a corpus, even when numbers, names and units were changed.

Both sides are normalised to templates with typed placeholders and joined on token window hashes.
A match counts only if its slot substitutions are consistent. Uses only built-in Spark functions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    desc,
    explode,
    flatten,
    least,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyard.llm.corpus import DOC_KEY, keyed_texts, numbers, run_steps, join_findings
from tallyard.sources.scratch import materialize, materialize_with_count

# Maximum number of window hashes (8 bytes each) to broadcast to filter the corpus before a shuffle.
MAX_BROADCAST_WINDOWS = 8_000_000

NUMBER, NAME, UNIT = "#number", "#name", "#unit"

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()
# Units of length, mass, volume, time, currency and proportion; names also match with a plural s.
UNIT_SIGNS = "mm cm km ft mg kg lb lbs oz ml mph $ € £ ¥ % ° inches feet".split()
UNIT_NAMES = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch foot yard mile
    gram kilogram ounce pound ton milliliter liter litre cup pint gallon
    second minute hour day week month year cent dollar euro percent degree
""".split()
# Common English sentence openers, which are not treated as names when capitalised.
OPENING_WORDS = """
    a after all an and as at but by each every find for from he her his how i if in is it of on she
    so that the then there they this to we what when where which who why with you
""".split()

_UNITS = [*UNIT_SIGNS, *UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES)]
_TOKEN_PATTERN = r"[\p{L}\p{M}]++|\p{N}++(?:[.,]\p{N}++)*+|[$€£¥%°]"


def tokenise(text: Column) -> Column:
    """Split a text into words, numbers and unit symbols, dropping other punctuation."""
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def to_template(tokens: Column) -> Column:
    """Lowercase the tokens and replace numbers, units and capitalised names with placeholders."""

    def normalise_token(token: Column) -> Column:
        word = lower(token)
        is_plain = (token >= "a") & (token < "{") & ~token.isin(NUMBER_WORDS + _UNITS)
        return (
            when(is_plain, word)
            .when(word.isin(NUMBER_WORDS) | token.rlike(r"^\p{N}"), NUMBER)
            .when(word.isin(_UNITS), UNIT)
            .when(token.rlike(r"^\p{Lu}\p{Ll}") & ~word.isin(OPENING_WORDS), NAME)
            .otherwise(word)
        )

    return transform(tokens, normalise_token)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_literals: int = 4,
    min_tokens: int = 13,
    min_consistency: float = 0.8,
) -> DataFrame:
    """Add ``contaminated`` and ``leaks``: (item_id, tokens, coverage, changed_slots, family).

    ``benchmark`` has ``item_id`` and ``text`` columns. An item is leaked if the windows of
    ``window`` tokens it shares with the document cover at least ``min_tokens`` of its tokens, or
    all of a shorter item. An item shorter than ``window`` is treated as one window. Aligned windows
    with fewer than ``min_literals`` literal (non-placeholder) words in total would match anywhere,
    so their numbers, names and units must match exactly.

    Aligned windows are checked for consistency together: each value in the item must always map to
    the same replacement, and two names must not map to the same one. ``min_consistency`` is the
    minimum fraction of consistent substitutions, and ``changed_slots`` counts the values that differ.

    Items that differ only in their slot values form a ``family``, whose ids are listed in each
    leak. For each family, the items matched verbatim are reported, or else the item with the most
    matched tokens, with ties broken by smallest id. Null texts, empty texts and items with fewer
    than ``min_literals`` tokens never match.
    """

    def compute_leaks() -> DataFrame:
        index = _build_benchmark_index(benchmark, window, min_literals)
        hits = _find_index_hits(keyed_texts(documents), index)
        return _collect_leaks(
            _find_leaks(hits, min_literals, min_tokens, min_consistency), index
        )

    return join_findings(
        documents,
        run_steps(documents.sparkSession, compute_leaks),
        lambda finding: {
            "contaminated": finding.isNotNull(),
            "leaks": coalesce(finding["leaks"], array()),
        },
    )


def _with_templates(texts: DataFrame) -> DataFrame:
    tokenised = texts.withColumn("tokens", tokenise(col("text"))).drop("text")
    return tokenised.withColumn("template", to_template(col("tokens")))


def _lowercase_tokens(tokens: Column) -> Column:
    return transform(tokens, lambda token: lower(token))


def _is_placeholder(word: Column) -> Column:
    return word.isin(NUMBER, NAME, UNIT)


def _build_benchmark_index(
    benchmark: DataFrame, window: int, min_literals: int
) -> DataFrame:
    """Return one row per item and ``window`` hash, with the window's ``kinds`` and ``values``."""
    tokens, template, position, length = map(
        col, ("tokens", "template", "at", "length")
    )
    items = _with_templates(benchmark.select("item_id", "text")).withColumn(
        "tokens", _lowercase_tokens(tokens)
    )
    # The consistency check depends only on which slots are equal, not on their actual values.
    equality_pattern = zip_with(
        template,
        tokens,
        lambda kind, word: when(_is_placeholder(kind), array_position(tokens, word)),
    )
    items = items.withColumn("size", size(tokens)).filter(
        col("size") >= max(min_literals, 1)
    )
    items = items.withColumn("length", least(lit(window), "size"))
    starts = numbers(1, col("size") - length + 1)

    def has_too_few_literals(start: Column) -> Column:
        literals = F.filter(
            F.slice(template, start, length), lambda word: ~_is_placeholder(word)
        )
        return size(literals) < min_literals

    family_hash = xxhash64(template, equality_pattern)
    tokens_hash = xxhash64(tokens)
    items = items.distinct().withColumns(
        {"family": family_hash, "wording": tokens_hash}
    )
    windows = items.withColumn("at", explode(starts))
    kinds = F.slice(template, position, length)
    values = F.slice(tokens, position, length)
    # Names are undetectable in all-lowercase or all-uppercase copies, so also index the template
    # of the lowercased tokens.
    hashes = array_distinct(array(xxhash64(kinds), xxhash64(to_template(values))))
    windows = windows.withColumns(
        {
            "kinds": kinds,
            "values": values,
            "weak": has_too_few_literals(position),
            "window": hashes,
        }
    )
    return materialize(
        windows.drop("template", "tokens").withColumn("window", explode("window"))
    )


def _find_index_hits(texts: DataFrame, index: DataFrame) -> DataFrame:
    """Join document windows to ``index``, adding each hit's ``position`` and ``found`` tokens."""
    lengths = index.select(collect_set("length")).first()[0]
    position = col("position")
    length = col("length")
    windows = (
        _with_templates(texts)
        .withColumn("length", explode(lit(lengths).cast("array<int>")))
        .withColumn("position", explode(numbers(1, size("template") - length + 1)))
        .select(
            *DOC_KEY,
            position,
            xxhash64(F.slice("template", position, length)).alias("window"),
            F.slice("tokens", position, length).alias("found"),
        )
    )
    index_hashes, hash_count = materialize_with_count(index.select("window").distinct())
    if hash_count <= MAX_BROADCAST_WINDOWS:
        windows = windows.join(broadcast(index_hashes), "window", "left_semi")
    hits = windows.join(index.hint("shuffle_hash"), "window")
    return materialize(hits.withColumn("found", _lowercase_tokens(col("found"))))


def _find_leaks(
    hits: DataFrame, min_literals: int, min_tokens: int, min_consistency: float
) -> DataFrame:
    def collect_union(arrays: Column) -> Column:
        return array_distinct(flatten(collect_set(arrays)))

    def count_distinct_slots(key_func: Callable[[Column], Column]) -> Column:
        return size(array_distinct(transform("slots", key_func)))

    slots = F.filter(
        arrays_zip("kinds", "values", "found"),
        lambda slot: _is_placeholder(slot["kinds"]),
    )
    covered_positions = sequence("at", col("at") + col("length") - 1)
    literal_positions = zip_with(
        "kinds", covered_positions, lambda kind, pos: when(~_is_placeholder(kind), pos)
    )
    # Windows that qualify on their own are also evaluated separately, so that a list of unrelated
    # values next to a quotation cannot make it fail the consistency check.
    is_standalone = ~col("weak") | (col("found") == col("values"))
    standalone_flags = when(is_standalone, lit([False, True])).otherwise(lit([False]))
    hits = hits.withColumn("alone", explode(standalone_flags))
    group_cols = [*DOC_KEY, "item_id", "family", "wording", "size"]
    aligned = hits.groupBy(*group_cols, "alone", col("position") - col("at")).agg(
        collect_union(slots).alias("slots"),
        collect_union(covered_positions).alias("covered"),
        size(collect_union(array_compact(literal_positions))).alias("literals"),
    )
    aligned = aligned.filter(col("alone") | (col("literals") >= min_literals))
    original_count = count_distinct_slots(lambda slot: slot["values"])
    replacement_count = count_distinct_slots(
        lambda slot: concat_ws(
            " ", slot["found"], when(slot["kinds"] != NAME, slot["values"])
        )
    )
    consistent = aligned.filter(
        least(original_count, replacement_count) >= min_consistency * size("slots")
    )

    changed_slots = size(
        F.filter("slots", lambda slot: slot["values"] != slot["found"])
    )
    items = consistent.groupBy(*group_cols).agg(
        size(collect_union(col("covered"))).alias("tokens"),
        size(collect_union(when(changed_slots == 0, col("covered")))).alias(
            "unchanged"
        ),
        F.max(changed_slots).alias("changed_slots"),
    )
    return items.filter(col("tokens") >= least(lit(min_tokens), "size"))


def _collect_leaks(leaks: DataFrame, index: DataFrame) -> DataFrame:
    """Select the representative leaks of each family and collect them per document in ``leaks``."""
    is_verbatim = col("unchanged") == col("tokens")
    order_cols = desc("quoted"), desc("tokens"), "item_id", "changed_slots"
    rank = row_number().over(
        Window.partitionBy(*DOC_KEY, "family").orderBy(*order_cols)
    )
    selected = leaks.withColumn("quoted", is_verbatim).withColumn("place", rank)
    selected = selected.filter("quoted or place = 1")

    # Wrap the id in a struct because collect_set drops nulls.
    item_ids = sort_array(collect_set(struct("item_id")))["item_id"]
    selected = selected.join(
        materialize(index.groupBy("family").agg(item_ids.alias("ids"))), "family"
    )
    coverage = (col("tokens") / col("size")).alias("coverage")
    changed_slots = (
        when(is_verbatim, 0).otherwise(col("changed_slots")).alias("changed_slots")
    )
    leak = struct(
        "item_id", "tokens", coverage, changed_slots, col("ids").alias("family")
    )
    return selected.groupBy(*DOC_KEY).agg(sort_array(collect_set(leak)).alias("leaks"))
