"""A trigram inverted index, with Boolean queries that prefilter documents for regex search.

Trigrams are lowercased, so one index serves both case-sensitive and case-insensitive patterns. See Cox,
"Regular expression matching with a trigram index", 2012.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Disjunctive normal form: an OR of clauses, each a set of trigrams that must all be present.
Query = frozenset[frozenset[str]]
MATCH_ALL: Query = frozenset({frozenset()})

# Larger character classes are treated as wildcards, and larger queries are not refined further.
# Both limits only add false positives, which the regex then filters out.
_MAX_CHAR_CLASS_SIZE = 6
_MAX_ALTERNATIVES = 32


def build_trigram_query(pattern: str) -> Query:
    """Build a trigram query that is satisfied by every text containing a match for `pattern`.

    Returns `MATCH_ALL` if no trigram is required, or if the pattern uses Java regex syntax that Python
    does not support or interprets differently.
    """
    masked_pattern = re.sub(r"\\[^v0]", "_", pattern)
    if re.search(r"\\|\[[^\]]*\[", masked_pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            parsed = syntax.parse(pattern)
    except (re.error, FutureWarning):
        return MATCH_ALL
    return _analyze_sequence(parsed)[1]


def _analyze_sequence(items: Iterable[tuple]) -> tuple[set[str] | None, Query]:
    """Return the exact strings a regex sequence matches (None if unknown or too many) and its trigram query."""
    query, literals, is_exact = MATCH_ALL, {""}, True
    for opcode, operand in items:
        strings, subquery = _analyze_node(opcode, operand)
        if strings is not None and len(literals) * len(strings) <= _MAX_ALTERNATIVES:
            literals = {prefix + suffix for prefix in literals for suffix in strings}
        else:
            query, literals, is_exact = (
                _and_queries(
                    _and_queries(query, _query_from_strings(literals)), subquery
                ),
                strings or {""},
                False,
            )
    return literals if is_exact else None, _and_queries(
        query, _query_from_strings(literals)
    )


def _analyze_node(opcode, operand) -> tuple[set[str] | None, Query]:
    if opcode is syntax.LITERAL and operand < 128:
        return {chr(operand).lower()}, MATCH_ALL
    if opcode is syntax.IN and len(operand) <= _MAX_CHAR_CLASS_SIZE:
        return _analyze_alternation([[member] for member in operand])
    if opcode is syntax.BRANCH:
        return _analyze_alternation(operand[1])
    if opcode is syntax.SUBPATTERN:
        return _analyze_sequence(operand[3])
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = operand
        if (min_repeats, max_repeats) == (0, 1):
            return _analyze_alternation([[], body])
        strings, query = _analyze_sequence(list(body) * min(min_repeats, 3))
        return strings if min_repeats == max_repeats <= 3 else None, query
    return None, MATCH_ALL


def _analyze_alternation(
    branches: Iterable[Iterable[tuple]],
) -> tuple[set[str] | None, Query]:
    strings, queries = zip(*map(_analyze_sequence, branches))
    return None if None in strings else set().union(*strings), _simplify_query(
        frozenset().union(*queries)
    )


def _query_from_strings(strings: set[str]) -> Query:
    return _simplify_query(
        {frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in strings}
    )


def _and_queries(left: Query, right: Query) -> Query:
    conjunction = _simplify_query(
        {left_clause | right_clause for left_clause in left for right_clause in right}
    )
    return (
        conjunction
        if len(conjunction) <= _MAX_ALTERNATIVES or left == MATCH_ALL
        else left
    )


def _simplify_query(clauses: Iterable[frozenset[str]]) -> Query:
    return frozenset(
        clause for clause in clauses if not any(other < clause for other in clauses)
    )


def document_number() -> Column:
    """Return a document's integer key in the index. Rows with the same key become candidates together."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("number")


def build_index(
    documents: DataFrame, trigrams: Sequence[str] | None = None
) -> DataFrame:
    """Build bitmap posting lists, with one `bits` bitmap per `trigram` and `block` of 64 document numbers.

    Pass `trigrams` to index only those, which is enough for a single scan. By default all trigrams are
    indexed, so the index can be stored and reused for other rules.
    """
    if trigrams is None:
        doc_trigrams = F.array_distinct(
            F.regexp_extract_all("folded", F.lit("(?s)(?=(...))."), 1)
        )
    else:
        doc_trigrams = F.array(
            *(
                F.when(F.col("folded").contains(trigram), trigram)
                for trigram in trigrams
            )
        )
    return (
        documents.select(document_number(), F.lower("text").alias("folded"))
        .select("number", F.explode(doc_trigrams).alias("trigram"))
        .filter("trigram IS NOT NULL")
        .groupBy("trigram", F.expr("shiftright(number, 6) AS block"))
        .agg(F.expr("bit_or(shiftleft(1L, int(number & 63))) AS bits"))
    )


def get_query_trigrams(queries: Iterable[Query]) -> list[str]:
    return sorted(
        {trigram for query in queries for clause in query for trigram in clause}
    )


def search_index(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Evaluate queries by intersecting and unioning posting lists.

    Returns each candidate document's `number` and the `names` of the queries it satisfies.
    """

    def get_postings(trigram: str) -> Column:
        return F.coalesce(F.try_element_at("postings", F.lit(trigram)), F.lit(0))

    def evaluate(query: Query) -> Column:
        clause_bitmaps = (
            reduce(lambda a, b: a.bitwiseAND(b), map(get_postings, clause))
            for clause in sorted(map(sorted, query))
        )
        return reduce(lambda a, b: a.bitwiseOR(b), clause_bitmaps)

    results = [
        F.struct(F.lit(name).alias("name"), evaluate(query).alias("bits"))
        for name, query in queries.items()
    ]
    return (
        index.filter(F.col("trigram").isin(get_query_trigrams(queries.values())))
        .groupBy("block")
        .agg(
            F.expr("map_from_entries(collect_list(struct(trigram, bits))) AS postings")
        )
        .select("block", F.inline(F.array(*results)))
        .filter("bits != 0")
        .selectExpr(
            "block",
            "name",
            "explode(filter(sequence(0, 63), at -> getbit(bits, at) = 1)) AS at",
        )
        .groupBy(F.expr("shiftleft(block, 6) + at AS number"))
        .agg(F.collect_list("name").alias("names"))
    )
