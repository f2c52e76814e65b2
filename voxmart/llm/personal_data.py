"""Personal data by bootstrapped contextual extraction, with built-in functions only.

Strict rules find the seeds. The words around every identifier-like string are its patterns, which
gives a graph of patterns and instances over the whole corpus. Confidence then flows back and forth:
a pattern is as good as the instances it is seen with, and an instance as good as its best pattern.
So "call me at" earns trust from well-formed phone numbers, and passes it on to a number without a
country code. See Agichtein and Gravano, "Snowball", ACM DL 2000.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxmart.llm.spans import DetectionRule, find_matches, with_spans
from voxmart.operators.skew import lookup
from voxmart.runtime.scratch import Checkpoint, ScratchSpace, save


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (1 + place % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    digits = _extract_digits(value)
    checksum = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), luhn_term),
        F.lit(0),
        lambda a, b: a + b,
    )
    return F.when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# Look-behinds and possessive repeats change no match. They keep time linear and the stack flat on long runs.
SEED_RULES = (
    DetectionRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    DetectionRule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    DetectionRule("card", r"[0-9](?:[ -]?[0-9]){12,}+", _is_card),
    DetectionRule("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
)

# What might be an identifier: an address, even a disguised one; a mix of letters and digits; a long number.
_EMAIL_LIKE_PATTERN = r"(?<![\w.%+-])[\w.%+-]++(?:@| ?[\[(]at[\])] ?)[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)*+"
_CODE_PATTERN = r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{6,}+"
_NUMBER_PATTERN = r"[+(]?[0-9](?:(?:\) | \(|[ ().-])?[0-9]){6,}+"
_CANDIDATE_RULE = DetectionRule(
    "candidate", f"{_EMAIL_LIKE_PATTERN}|{_CODE_PATTERN}|{_NUMBER_PATTERN}"
)

# A pattern only vouches for instances of the same rough shape as those it was learnt from.
_VALUE_SHAPE_SQL = r"""
    CASE WHEN value RLIKE r'@|[\[(]at[\])]' THEN 'address'
         WHEN value RLIKE '[A-Za-z]' THEN 'code'
         WHEN regexp_count(value, '[0-9]') > 12 THEN 'long number'
         ELSE 'number' END
"""


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    *,
    min_confidence: float = 0.6,
    min_support: int = 3,
    max_passes: int = 4,
) -> DataFrame:
    """Add `spans`: structs of `start`, `end`, `kind`, `learned` and `confidence`, in text order.

    Matches of `SEED_RULES` are always reported, with `learned` false. Learned spans never overlap
    them. Pass the result to `spans.redact` to mask the text.

    Every input row is returned with its other columns; one named `spans` is replaced. Null and empty
    texts have no spans, and long ones are searched whole. Ids may be null or repeated. Repeated rows
    and copies add no evidence, since a pattern counts each instance once. If two kinds tie for an
    instance, the alphabetically last wins.

    Args:
        seeds: Further known identifiers as `kind` and `value`, such as customer numbers.
        min_confidence: The mean confidence of its instances at which a pattern is trusted.
        min_support: How many different trusted instances of one kind a pattern needs.
        max_passes: How many steps trust may travel from the seeds, which limits drift.
    """
    with ScratchSpace(documents.sparkSession) as scratch:
        mentions = scratch.save(_extract_mentions(documents)).rows
        strict = mentions.filter("NOT learned")
        candidates = mentions.filter("learned").drop("kind")
        known = strict.select("instance", "kind")
        if seeds is not None:
            known = known.union(
                seeds.dropna(subset=["kind", "value"]).select(_instance_hash(), "kind")
            )
        certain = known.withColumn("confidence", F.lit(1.0))

        graph = scratch.save(
            mentions.selectExpr("instance", "explode(patterns) AS pattern").distinct()
        ).rows
        trusted = scratch.save(_select_best_kind(certain))
        for _ in range(max_passes):
            patterns = scratch.save(
                _score_patterns(graph, trusted, min_confidence, min_support)
            )
            vouched = lookup(
                graph,
                patterns.rows,
                "pattern",
                table_size=patterns.size,
                spread_by=["instance"],
            )
            before, trusted = trusted, scratch.save(
                _select_best_kind(certain.unionByName(vouched.drop("pattern")))
            )
            if trusted.count == before.count:
                break

        learned = lookup(
            candidates,
            trusted.rows,
            "instance",
            table_size=trusted.size,
            spread_by=["doc_id", "start"],
        )
        found = (
            strict.withColumn("confidence", F.lit(1.0))
            .unionByName(learned)
            .drop("instance", "patterns")
        )
        return with_spans(documents, save(found).rows, "learned", "confidence")


def _instance_hash() -> Column:
    return F.xxhash64(F.lower("value")).alias("instance")


def _extract_mentions(documents: DataFrame) -> DataFrame:
    """Seeds, and candidates that overlap none, each with its `instance` and `patterns`."""
    texts = documents.select("doc_id", "text").filter(F.col("text").rlike(r"[0-9@\])]"))
    needed = {"email": "@", "phone": "+"}
    matches = find_matches(
        texts,
        [*SEED_RULES, _CANDIDATE_RULE],
        lambda rule: F.col("text").contains(needed.get(rule.kind, "")),
    )

    is_seed = F.col("kind") != _CANDIDATE_RULE.kind
    in_text = Window.partitionBy("doc_id", "text_hash")
    last_end = F.max(F.when(is_seed, F.col("end"))).over(in_text.orderBy("start"))
    next_start = F.min(F.when(is_seed, F.col("start"))).over(
        in_text.orderBy(F.desc("start"))
    )
    overlaps = F.coalesce(
        (last_end > F.col("start")) | (next_start < F.col("end")), F.lit(False)
    )

    def words(side: str) -> Column:
        return F.regexp_extract_all(F.lower(side), F.lit(r"\p{L}+"), 0)

    second_last, last, following = (
        F.try_element_at(words(side), F.lit(index))
        for side, index in (("before", -2), ("before", -1), ("after", 1))
    )
    contexts = F.array(
        F.concat(last, F.lit(" _")),
        F.concat(second_last, F.lit(" "), last, F.lit(" _")),
        F.concat(last, F.lit(" _ "), following),
    )
    patterns = F.transform(
        F.array_compact(contexts),
        lambda context: F.xxhash64(context, F.expr(_VALUE_SHAPE_SQL)),
    )
    return (
        matches.withColumn("overlaps", overlaps)
        .filter(is_seed | ~F.col("overlaps"))
        .withColumns({"learned": ~is_seed, "patterns": patterns})
        .select(
            "doc_id",
            "text_hash",
            "kind",
            "start",
            "end",
            "learned",
            _instance_hash(),
            "patterns",
        )
    )


def _score_patterns(
    graph: DataFrame, trusted: Checkpoint, min_confidence: float, min_support: int
) -> DataFrame:
    """Score each pattern for each kind. One imagined wrong instance keeps rare patterns modest."""
    scored = lookup(
        graph,
        trusted.rows,
        "instance",
        table_size=trusted.size,
        spread_by=["pattern"],
        how="left",
    )
    return (
        scored.groupBy("pattern", "kind")
        .agg(
            F.expr("count(1) AS support"),
            F.expr("double(sum(CAST(confidence AS decimal(7, 6)))) AS evidence"),
        )
        .groupBy("pattern")
        .agg(
            F.expr("sum(support) AS instances"),
            F.expr("max(struct(evidence, kind, support)) AS best"),
        )
        .filter(F.col("best.support") >= min_support)
        .selectExpr(
            "pattern", "best.kind", "best.evidence / (instances + 1) AS confidence"
        )
        .filter(F.col("confidence") >= min_confidence)
    )


def _select_best_kind(claims: DataFrame) -> DataFrame:
    best = claims.groupBy("instance").agg(
        F.expr("max(struct(confidence, kind)) AS best")
    )
    return best.select("instance", "best.kind", "best.confidence")
