"""Per-section token counts, computed by tokenizing each document once.

Tokenizing sections separately produces different boundary tokens from those a model would see.
Instead, tokens of the full text are mapped to character offsets and joined to the sections they
overlap.
"""

import base64
from collections.abc import Callable, Iterator
from itertools import accumulate, pairwise
from pathlib import Path
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    struct,
)
from tokenizers import Tokenizer

from tallyard.llm.batches import values
from tallyard.llm.corpus import with_struct_fields

AllocationRule = Literal["majority", "first", "proportional"]
Spans = tuple[np.ndarray, np.ndarray]

SECTIONS_TYPE = "array<struct<name:string,start:int,end:int>>"

# Pre-tokenization pattern for byte-level BPE, which rank files do not include.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_COUNTS_DDL = (
    "n_tokens bigint, n_crossing bigint, n_outside bigint, "
    "sections array<struct<name:string,start:int,end:int,tokens:double>>"
)
_SECTION_ARROW_TYPE = pa.struct(
    {
        "name": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "tokens": pa.float64(),
    }
)
_COUNTS_ARROW_TYPE = pa.struct(
    dict.fromkeys(["n_tokens", "n_crossing", "n_outside"], pa.int64())
    | {"sections": pa.list_(_SECTION_ARROW_TYPE)}
)


def count_tokens(
    documents: DataFrame,
    vocab_path: str,
    sections: Column | None = None,
    rule: AllocationRule = "majority",
) -> DataFrame:
    """Add ``n_tokens`` and a ``sections`` array with the ``tokens`` allocated to each section.

    ``vocab_path`` is a ``.tiktoken`` rank file or a ``tokenizers`` JSON file on the driver.
    ``sections`` lists (name, start, end) in code points, end exclusive. By default each line,
    including its newline, is a section named by its line number. Sections are sorted by start and
    clipped to the text bounds and the end of the previous section. Those with a null start or end
    are dropped.

    ``n_crossing`` counts tokens that overlap multiple sections. Depending on ``rule``, each is
    allocated to the section with the largest overlap (the earlier on a tie), to the first section,
    or to all of them proportionally. ``n_outside`` counts tokens that overlap no section, so the
    section counts and ``n_outside`` always sum to ``n_tokens``. Null text is treated as empty, and
    special token strings are encoded as ordinary text.
    """
    if rule not in get_args(AllocationRule):
        raise ValueError(
            f"rule must be one of {get_args(AllocationRule)}, not {rule!r}"
        )
    load_tokenizer = (
        _rank_file_spans if vocab_path.endswith(".tiktoken") else _tokenizer_file_spans
    )
    vocab_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(vocab_path).read_bytes()
    )
    by_line = sections is None

    @arrow_udf(_COUNTS_DDL)
    def count_section_tokens(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        get_token_spans = load_tokenizer(vocab_broadcast.value)
        for texts, section_lists in batches:
            counts = []
            for text, specs in zip(values(texts.fill_null("")), values(section_lists)):
                specs = (
                    _line_sections(text)
                    if by_line
                    else _clip_sections(specs or [], len(text))
                )
                counts.append(_allocate_tokens(get_token_spans(text), specs, rule))
            yield pa.array(counts, _COUNTS_ARROW_TYPE)

    sections_col = (lit(None) if by_line else sections).cast(SECTIONS_TYPE)
    return with_struct_fields(documents, count_section_tokens("text", sections_col))


def concat_fields(fields: list[str], separator: str = "\n") -> tuple[Column, Column]:
    """Return the concatenated columns and one section per column, treating nulls as empty."""
    texts = [coalesce(col(field).cast("string"), lit("")) for field in fields]
    starts = accumulate(
        (length(text) + len(separator) for text in texts), initial=lit(0)
    )
    sections = [
        struct(
            lit(field).alias("name"),
            start.alias("start"),
            (start + length(text)).alias("end"),
        )
        for field, text, start in zip(fields, texts, starts)
    ]
    return concat_ws(separator, *texts), array(*sections)


def _allocate_tokens(
    tokens: Spans, sections: list[tuple], rule: AllocationRule
) -> tuple:
    """Match tokens to sorted, disjoint sections using binary search and return the counts."""
    nonempty = [idx for idx, (_, start, end) in enumerate(sections) if start < end]
    starts, ends = (
        np.array([sections[idx][1:] for idx in nonempty], int).reshape(-1, 2).T
    )
    first_section = np.searchsorted(ends, tokens[0], side="right")
    num_overlaps = np.searchsorted(starts, tokens[1]) - first_section
    counts = np.bincount(
        first_section[num_overlaps == 1], minlength=len(nonempty)
    ).astype(float)
    crossing = np.flatnonzero(num_overlaps > 1)
    for token in crossing:
        matched = slice(
            first_section[token], first_section[token] + num_overlaps[token]
        )
        overlap = ends[matched].clip(max=tokens[1][token]) - starts[matched].clip(
            min=tokens[0][token]
        )
        if rule == "proportional":
            counts[matched] += overlap / overlap.sum()
        else:
            counts[matched.start + (overlap.argmax() if rule == "majority" else 0)] += 1
    count_by_idx = dict(zip(nonempty, counts.tolist()))
    section_rows = [
        (*section, count_by_idx.get(idx, 0.0)) for idx, section in enumerate(sections)
    ]
    return (
        len(first_section),
        len(crossing),
        np.count_nonzero(num_overlaps < 1),
        section_rows,
    )


def _line_sections(text: str) -> list[tuple]:
    bounds = accumulate((len(line) + 1 for line in text.split("\n")), initial=0)
    return [
        (str(line_number), start, min(end, len(text)))
        for line_number, (start, end) in enumerate(pairwise(bounds), start=1)
        if start < len(text)
    ]


def _clip_sections(sections: list[dict | None], text_length: int) -> list[tuple]:
    valid_specs = [
        spec for spec in sections if spec and None not in (spec["start"], spec["end"])
    ]
    clipped, end = [], 0
    for spec in sorted(valid_specs, key=lambda spec: spec["start"]):
        start = min(max(spec["start"], end), text_length)
        end = min(max(spec["end"], start), text_length)
        clipped.append((spec["name"], start, end))
    return clipped


def _rank_file_spans(content: bytes) -> Callable[[str], Spans]:
    entries = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    token_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    token_sizes[list(ranks.values())] = list(map(len, ranks))

    def build_encoding(pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "file", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    default_encoding = build_encoding(SPLIT_PATTERN)

    def encode(text: str) -> np.ndarray:
        try:
            return default_encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's pre-tokenizer overflows its stack on very long runs of whitespace.
            apply_bpe = build_encoding(r"(?s).+").encode_ordinary
            return np.concatenate(
                [apply_bpe(piece) for piece in regex.findall(SPLIT_PATTERN, text)]
            )

    def get_token_spans(text: str) -> Spans:
        lengths = token_sizes[encode(text)]
        ends = np.cumsum(lengths)
        if text.isascii():
            return ends - lengths, ends
        # A token containing part of a multi-byte character spans the whole character.
        char_counts = np.cumsum(np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80)
        return char_counts[ends - lengths] - 1, char_counts[ends - 1]

    return get_token_spans


def _tokenizer_file_spans(content: bytes) -> Callable[[str], Spans]:
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True

    def get_token_spans(text: str) -> Spans:
        offsets = tokenizer.encode(text, add_special_tokens=False).offsets
        starts, ends = np.array(offsets, int).reshape(-1, 2).T
        return starts, np.maximum(ends, starts + 1)

    return get_token_spans
