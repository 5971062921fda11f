"""Document fingerprints: a Merkle tree over paragraphs and sections.

A paragraph is a stretch up to the next sentence mark, bar or line end, at most
48 characters long.  A section ends after each paragraph whose hash is a multiple of
16, so sections are cut by what stands in them, and an insertion leaves those
after it as they were.  The root tells equal texts from different ones, sections
and paragraphs show where two texts differ, and the share of equal paragraphs
tells how alike they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARAGRAPH = r"[^.!?|\n]{1,48}[.!?|\n]*|[.!?|\n]+"
SECTION = 16


def paragraph_hashes(text: Column) -> Column:
    """A hash of every paragraph, in order; a null text counts as empty and has none."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))
    return F.transform(found, lambda part: F.xxhash64(part))


def section_hashes(paragraphs: Column) -> Column:
    """A hash of every section, in order; one has 16 paragraphs on average."""
    is_end = lambda x, i: (F.pmod(x, F.lit(SECTION)) == 0) | (i == F.size(paragraphs) - 1)
    ends = F.array_compact(F.transform(paragraphs, lambda x, i: F.when(is_end(x, i), i + 1)))
    before = F.concat(F.array(F.lit(0)), ends)
    spans = F.filter(F.arrays_zip(before.alias("after"), ends.alias("end")), lambda span: span["end"].isNotNull())
    return F.transform(
        spans, lambda span: F.xxhash64(F.slice(paragraphs, span["after"] + 1, span["end"] - span["after"]))
    )


def _hex(value: Column, digits: int) -> Column:
    return F.lower(F.substring(F.lpad(F.hex(value), 16, "0"), 17 - digits, digits))


def fingerprint(paragraphs: Column) -> Column:
    """The tree as text: its root, then eight digits for each paragraph."""
    root = F.xxhash64(section_hashes(paragraphs), F.size(paragraphs))
    return F.concat_ws(":", _hex(root, 16), F.array_join(F.transform(paragraphs, lambda x: _hex(x, 8)), ""))


def likeness(left: Column, right: Column) -> Column:
    """Twice the paragraphs in common over those of both texts, from 0 to 1; two empty texts are alike."""
    both = F.size(F.array_distinct(left)) + F.size(F.array_distinct(right))
    return F.when(both == 0, F.lit(1.0)).otherwise(2.0 * F.size(F.array_intersect(left, right)) / both)


def differing_sections(left: Column, right: Column) -> Column:
    """Numbers, from 0, of the sections of the left text that the right one lacks."""
    sections = section_hashes(left)
    lacking = F.array_except(sections, section_hashes(right))
    return F.array_compact(F.transform(sections, lambda x, i: F.when(F.array_contains(lacking, x), i)))


def fingerprint_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``paragraphs`` (hashes, for ``likeness``) of every row.

    Equal texts have equal fingerprints.  Null and empty texts share that of no
    paragraphs.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), paragraph_hashes(F.col(text)).alias("paragraphs"))
    return rows.select("doc_id", fingerprint(F.col("paragraphs")).alias("fingerprint"), "paragraphs")
