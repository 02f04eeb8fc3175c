"""The citation graph: which reported cases and statutes each opinion cites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlens.functions.text import WHITESPACE_CLASS
from courtlens.plans.store import cut_lineage
from courtlens.sources import responses as rs

# Reporters and codes as opinions abbreviate them.
REPORTERS = [
    "U.S.", "S. Ct.", "F.", "F.2d", "F.3d", "F. Supp.", "F. Supp. 2d", "F. Supp. 3d", "U.S.C.", "U.S.C. §",
]
_GAP = WHITESPACE_CLASS + "+"
_REPORTER = "|".join(_GAP.join(part.replace(".", r"\.") for part in reporter.split(" ")) for reporter in REPORTERS)
CITATION = f"(?<![A-Za-z0-9])[0-9]+{_GAP}(?:{_REPORTER}){_GAP}[0-9]+(?![A-Za-z0-9])"


def citations_in(text: Column) -> Column:
    """All citations of a text from left to right, written with single spaces; null text gives null."""
    found = F.regexp_extract_all(text, F.lit(CITATION), F.lit(0))
    return F.transform(found, lambda c: F.regexp_replace(c, _GAP, " "))


def case_citations(responses: DataFrame) -> DataFrame:
    """(source_id, citation, n_mentions, cited_source_id) for every citation of every case.

    A case that landed several times counts as first landed. A citation leads to
    the lowest source_id that is itself cited by that text, null if none is.
    Texts are read once; only what they cite moves between tasks.
    """
    cases = rs.decoded_pages(responses).select("fetch_seq", F.posexplode("page.results").alias("result_pos", "case"))
    read = cut_lineage(
        cases.select(
            F.col("case.id").alias("source_id"),
            F.struct("fetch_seq", "result_pos").alias("place"),
            F.col("case.citations.cite").alias("own"),
            citations_in(rs.opinion_text(F.col("case.casebody.data.opinions"))).alias("cited"),
        ).where("source_id is not null")
    )
    first = read.groupBy("source_id").agg(F.min_by("cited", "place").alias("cited"))
    mentions = first.select("source_id", F.explode("cited").alias("citation")).groupBy("source_id", "citation").agg(
        F.count(F.lit(1)).alias("n_mentions")
    )
    known = read.select("source_id", F.explode("own").alias("citation")).groupBy("citation").agg(
        F.min("source_id").alias("cited_source_id")
    )
    return mentions.join(known, "citation", "left").select("source_id", "citation", "n_mentions", "cited_source_id")
