"""Count tokens per field or section of a document.

Tokens can cross section boundaries, so counts from tokenizing sections separately do not add up to
the document total. Instead, each document is tokenized once and the tokens' character spans are
joined to its sections. A section is a struct of `name`, `start` and `end` that covers the
zero-based character range [`start`, `end`).
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    explode,
    length,
    lit,
    struct,
)

from ledgermart.llm.arrays import (
    run_start_mask,
    to_list_array,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    to_struct_array,
    segment_sums,
)
from ledgermart.llm.corpus import with_struct_fields
from ledgermart.llm.tasks import apply_text_udf, sanitize_text
from ledgermart.llm.texts import Spans, Texts
from ledgermart.llm.tokenizing import read_vocabulary, text_encoder

# A token that overlaps several sections is attributed to the one with the largest overlap (ties go
# to the earliest), the one that starts first, or the one that starts last.
ATTRIBUTION_RULES = ("most", "first", "last")

_RESULT_SCHEMA = """
    n_tokens bigint, n_crossing_tokens bigint, n_outside_tokens bigint,
    sections array<struct<name: string, start: bigint, end: bigint, n_tokens: bigint>>
"""


def count_tokens(
    documents: DataFrame,
    vocabulary_file: str,
    sections: Column | str | None = None,
    rule: str = "most",
) -> DataFrame:
    """Add `n_tokens`, and `sections` with the `n_tokens` attributed to each section by `rule`.

    If `sections` is omitted, the first non-blank line is the "opening" and each later one is a
    "paragraph". Explicit sections may be unordered, overlap or leave gaps. They are clipped to the
    text, and a null bound defaults to the start or end of the text. `n_outside_tokens` counts
    tokens that overlap no section; together with the section counts, it sums to `n_tokens`.
    `n_crossing_tokens` counts tokens that overlap more than one section.

    Each row is counted in full and independently, regardless of its id and other columns. A null
    or empty text has no tokens, and a null section list is treated as empty.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"the rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    vocabulary = read_vocabulary(vocabulary_file)

    def count_batch(
        texts: Texts, section_lists: pa.ListArray | None = None
    ) -> pa.Array:
        names, spans = (
            _infer_line_sections(texts)
            if section_lists is None
            else _parse_explicit_sections(texts, section_lists)
        )
        return _attribute_tokens(
            texts, text_encoder(vocabulary).spans(texts), names, spans, rule
        )

    section_columns = [] if sections is None else [array_compact(sections)]
    return with_struct_fields(
        documents, apply_text_udf(count_batch, _RESULT_SCHEMA, "text", *section_columns)
    )


def concat_fields(
    records: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate `fields` in order into `text`, and add `sections` with one section per field.

    Null fields are treated as empty. Separators are not part of any section.
    """
    values = [sanitize_text(field) for field in fields]
    sections = []
    start = lit(0)
    for field, value in zip(fields, values):
        end = start + length(value)
        bounds = start.alias("start"), end.alias("end")
        sections.append(struct(lit(field).alias("name"), *bounds))
        start = end + len(separator)
    text = concat_ws(separator, *values)
    return records.withColumns({"text": text, "sections": array(*sections)})


def sum_tokens_by_section(token_counts: DataFrame, *group_columns: str) -> DataFrame:
    """Count `sections` and sum `n_tokens`, grouped by `group_columns` and `section` name."""
    sections = token_counts.select(*group_columns, explode("sections").alias("section"))
    return sections.groupBy(*group_columns, col("section.name").alias("section")).agg(
        count("*").alias("sections"), F.sum("section.n_tokens").alias("n_tokens")
    )


def _infer_line_sections(texts: Texts) -> tuple[pa.Array, Spans]:
    lines = texts.lines
    names = pc.if_else(
        run_start_mask(segment_ids(lines.offsets)), "opening", "paragraph"
    )
    starts, ends = texts.character_positions(np.stack([lines.starts, lines.ends]))
    return names, Spans(starts, ends, lines.offsets)


def _parse_explicit_sections(
    texts: Texts, section_lists: pa.ListArray
) -> tuple[pa.Array, Spans]:
    sections = section_lists.flatten()
    offsets = sizes_to_offsets(section_lists.value_lengths().fill_null(0).to_numpy())
    bounds = texts.character_positions(texts.offsets)
    text_ids = segment_ids(offsets)
    base_offsets = bounds[text_ids]
    text_lengths = np.diff(bounds)[text_ids]
    starts, ends = (sections.field(name).cast(pa.int64()) for name in ("start", "end"))
    starts = np.clip(starts.fill_null(0).to_numpy(), 0, text_lengths)
    ends = np.clip(pc.coalesce(ends, text_lengths).to_numpy(), starts, text_lengths)
    names = sections.field("name").cast(pa.string())
    return names, Spans(base_offsets + starts, base_offsets + ends, offsets)


def _attribute_tokens(
    texts: Texts, tokens: Spans, names: pa.Array, sections: Spans, rule: str
) -> pa.StructArray:
    """Attribute tokens to sections according to `rule` and return the counts for each text.

    Tokens are sorted by position, so those that overlap a section form a contiguous range.
    """
    first_token = np.searchsorted(tokens.ends, sections.starts, "right")
    end_token = np.maximum(
        np.searchsorted(tokens.starts, sections.ends, "left"), first_token
    )
    end_token = np.where(sections.starts < sections.ends, end_token, first_token)
    num_bins = len(tokens.starts) + 1
    sections_per_token = np.cumsum(
        np.bincount(first_token, minlength=num_bins)
        - np.bincount(end_token, minlength=num_bins)
    )
    crossing_tokens = np.flatnonzero(sections_per_token > 1)

    low = np.searchsorted(crossing_tokens, first_token)
    high = np.searchsorted(crossing_tokens, end_token)
    section_idx = segment_ids(sizes_to_offsets(high - low))
    token_idx = crossing_tokens[concat_ranges(low, high - low)]
    start = sections.starts[section_idx]
    end = sections.ends[section_idx]
    overlap = np.minimum(end, tokens.ends[token_idx]) - np.maximum(
        start, tokens.starts[token_idx]
    )
    sort_keys = {"most": (start, -overlap), "first": (start,), "last": (-start,)}[rule]
    order = np.lexsort((*sort_keys, token_idx))
    num_attributed = np.bincount(
        section_idx[order][run_start_mask(token_idx[order])], minlength=len(first_token)
    )
    counts = (end_token - first_token) - (high - low) + num_attributed

    base_offsets = texts.character_positions(texts.offsets)[
        segment_ids(sections.offsets)
    ]
    section_structs = to_struct_array(
        name=names,
        start=sections.starts - base_offsets,
        end=sections.ends - base_offsets,
        n_tokens=counts,
    )
    return to_struct_array(
        n_tokens=tokens.counts,
        n_crossing_tokens=np.diff(np.searchsorted(crossing_tokens, tokens.offsets)),
        n_outside_tokens=tokens.counts - segment_sums(counts, sections.offsets),
        sections=to_list_array(sections.offsets, section_structs),
    )
