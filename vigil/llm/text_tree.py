"""Document fingerprints as Merkle trees over sections and paragraphs.

A text is cut into sections at blank lines, sections into paragraphs at line ends, and
paragraphs into short pieces, losing nothing. Each level's digest covers the digests below it, so
equal roots mean equal texts, and where roots differ only differing branches
need a look to find the edits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Code points of a paragraph's smallest piece.
PIECE = 32


def text_tree(text: Column) -> Column:
    """``root, sections``: each section has a ``digest`` and ``paragraphs`` with ``digest`` and ``pieces`` (hashes).

    A null text is an empty one.
    """
    def paragraph(p: Column) -> Column:
        return F.struct(F.sha2(p, 256).alias("digest"), F.transform(
            F.regexp_extract_all(p, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0)), lambda x: F.xxhash64(x)).alias("pieces"))

    def section(s: Column) -> Column:
        return F.transform(F.split(s, r"(?<=\n)(?!\n|$)"), paragraph)

    def over(digests: Column) -> Column:
        return F.sha2(F.array_join(digests, ""), 256)

    sections = F.transform(F.split(F.coalesce(text, F.lit("")), r"(?<=\n\n)(?!\n)"), section)
    digested = F.transform(sections, lambda ps: F.struct(over(ps.digest).alias("digest"), ps.alias("paragraphs")))
    return F.aggregate(F.array(digested), F.struct(F.lit("").alias("root"), F.array().cast(_SECTIONS).alias("sections")),
                       lambda _, s: F.struct(over(s.digest).alias("root"), s.alias("sections")))


_SECTIONS = "array<struct<digest:string,paragraphs:array<struct<digest:string,pieces:array<bigint>>>>>"


def pieces(tree: Column) -> Column:
    """The distinct piece hashes of a tree."""
    return F.array_distinct(F.flatten(F.flatten(F.transform(tree.sections, lambda s: s.paragraphs.pieces))))


def likeness(root: Column, own: Column, other_root: Column, other: Column) -> Column:
    """1 for equal roots, else the share of distinct pieces that two texts have in common."""
    both = F.size(F.array_intersect(own, other))
    return F.when(root == other_root, 1.0).otherwise(2 * both / F.greatest(F.lit(1), F.size(own) + F.size(other)))


def edited_paragraphs(old: Column, new: Column) -> Column:
    """``section, paragraph`` (from 0) of every paragraph in the new tree that its old tree has nowhere.

    Sections whose digests the old tree has are not searched.
    """
    known = F.flatten(old.sections.paragraphs).digest
    places = F.transform(new.sections, lambda s, i: F.when(F.array_contains(old.sections.digest, s.digest), F.array().cast(_PLACES))
                         .otherwise(F.filter(F.transform(s.paragraphs, lambda p, j: F.when(
                             ~F.array_contains(known, p.digest), F.struct(i.alias("section"), j.alias("paragraph")))),
                             lambda x: x.isNotNull())))
    return F.flatten(places)


_PLACES = "array<struct<section:int,paragraph:int>>"
