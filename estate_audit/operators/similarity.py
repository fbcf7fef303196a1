"""Exact search for strings within edit distance 1, implemented as an equi-join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from estate_audit.storage.files import materialize

# A deletion signature is a text with one character removed, plus that character's 1-based position.
_NOWHERE, _ANYWHERE = 0, -1


def nearest_within_one_edit(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find the nearest candidates within edit distance 1 of each distinct non-empty ``text``.

    ``candidates`` has a ``text`` and a unique ``name``. The result has the ``distance``, the
    number of ``candidates`` at that distance and their minimum ``name``.

    Two texts differ by a substitution if they match after deleting the same position from both, and
    by an insertion if a deletion from one yields the other. Candidates are pre-aggregated by
    deletion signature before the join, which avoids generating text pairs and counts each candidate
    at distance 1 exactly once.
    """
    candidate_counts = (
        candidates.filter("text <> ''")
        .groupBy("text")
        .agg(expr("count(*) AS candidates"), expr("min(name) AS name"))
    )
    agg_exprs = [expr("sum(candidates) AS candidates"), expr("min(name) AS name")]
    queries = texts.select("text").filter("text <> ''").distinct()
    probes = _with_deletion_signatures(
        queries, whole_as=[_NOWHERE, _ANYWHERE], shortened_as=_NOWHERE
    )
    probes = materialize(probes, "name-signatures")
    candidate_signatures = _with_deletion_signatures(
        candidate_counts, whole_as=[_NOWHERE], shortened_as=_ANYWHERE
    )
    join_keys = ["place", "rest"]
    index = (
        candidate_signatures.join(probes, join_keys, "left_semi")
        .groupBy(join_keys)
        .agg(*agg_exprs)
    )
    is_exact_match = f"place = {_NOWHERE} AND rest = {_digest_expr('text')}"
    return (
        probes.join(index, join_keys)
        .groupBy("text", expr(f"if({is_exact_match}, 0, 1) AS distance"))
        .agg(*agg_exprs)
        .groupBy("text")
        .agg(expr("min(struct(distance, candidates, name)) AS nearest"))
        .select("text", "nearest.*")
    )


def _with_deletion_signatures(
    df: DataFrame, whole_as: list[int], shortened_as: int
) -> DataFrame:
    deletion_digest = _digest_expr("overlay(text, '', at, 1)")
    deletions_expr = f"transform(sequence(1, length(text)), at -> {deletion_digest})"
    full_text_structs = ", ".join(
        f"struct({position} AS place, {_digest_expr('text')} AS rest)"
        for position in whole_as
    )
    signatures_expr = f"""inline(concat(
        array({full_text_structs}),
        transform(_shortened, (rest, at) -> struct(at + 1 AS place, rest)),
        transform(array_distinct(_shortened), rest -> struct({shortened_as} AS place, rest))))"""
    return df.withColumn("_shortened", expr(deletions_expr)).selectExpr(
        *df.columns, signatures_expr
    )


def _digest_expr(text_expr: str) -> str:
    """Build SQL for a fixed-size digest, so signatures don't grow quadratically in text length."""
    return f"substring(unhex(sha2({text_expr}, 256)), 1, 16)"
