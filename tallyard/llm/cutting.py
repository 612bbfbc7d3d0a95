"""Remove byte ranges from texts."""

from collections.abc import Iterable
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tallyard.llm.batches import listed, values

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_CUT_RESULT_TYPE = pa.struct({"kept": pa.binary(), "removed": _SPANS_TYPE})


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove spans from a binary text, returning the ``kept`` bytes and merged ``removed`` spans.

    ``spans`` have a ``start`` and an exclusive ``end`` and may overlap. A null array removes nothing.
    """

    @arrow_udf("kept binary, removed array<struct<start:int,end:int>>")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        ranges = zip(
            *(listed(span_lists.flatten().field(name)) for name in ("start", "end"))
        )
        spans_per_text = (
            islice(ranges, count)
            for count in listed(span_lists.value_lengths().fill_null(0))
        )
        return pa.array(
            map(_cut_spans, values(texts), spans_per_text),
            _CUT_RESULT_TYPE,
            size=len(texts),
        )

    return remove_spans_udf(text, spans)


def _cut_spans(
    text: bytes, spans: Iterable[tuple[int, int]]
) -> tuple[bytes, list[tuple[int, int]]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    bounds = [0, *(bound for span in merged for bound in span), len(text)]
    return (
        b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2])),
        merged,
    )
