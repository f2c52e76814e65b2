"""Detect licenses by the digest of their normalized text, using only built-in functions.

Normalization ignores differences that the SPDX matching guidelines consider immaterial. Any other
change produces a different digest, so a license with an added clause never matches the original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxmart.llm.license_texts import iter_license_variants
from voxmart.llm.rows import bloom_semi_join, text_hash, unpack_rows, join_findings
from voxmart.operators.skew import lookup
from voxmart.runtime.scratch import save
from voxmart.runtime.session import create_local_df

# Maps variants to canonical spellings. Spaces and hyphens, as in "sub-license", are stripped beforehand.
_SPELLING_VARIANTS = {
    "licence": "license",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "organis": "organiz",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "centre": "center",
    "favour": "favor",
    "labour": "labor",
    "judgement": "judgment",
    "offence": "offense",
    "practise": "practice",
    "programme": "program",
    "whilst": "while",
    "owner": "holder",
    "https": "http",
    "&": "and",
}

# Both patterns may follow a comment marker. Requiring a year or symbol avoids matching a line-wrapped "copyright notice".
_COPYRIGHT_LINE = r"(?:copyright[ :]*+(?:\(c\)|©|[0-9]{4}|[<\[{]y)|(?:©|\(c\)) *+(?:copyright|[0-9]{4}))[^\n]*+"
_LIST_NUMBER = r"(?:[0-9]{1,2}[.)]|\([a-z0-9]\)) "
_IGNORED_PATTERN = rf"\n[ \t#*/;%<!-]*+(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})"


def built_in_licenses(spark: SparkSession) -> DataFrame:
    """Return a catalogue of common short licenses, file headers and notices, with columns `license` and `text`."""
    return create_local_df(
        spark, iter_license_variants(), "license string, text string"
    )


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalogue from one file per license, named by its identifier as in the SPDX license list."""
    files = spark.read.text(directory, wholetext=True)
    return files.selectExpr(
        "regexp_replace(_metadata.file_name, '[.]txt$', '') AS license", "value AS text"
    )


def normalize_license_text(text: Column | str) -> Column:
    """Lowercase the text, standardize its spelling, and keep only letters, digits and line feeds.

    Copyright lines and list numbering are removed.
    """
    normalized = F.regexp_replace(
        F.concat(F.lit("\n"), F.lower(text)), _IGNORED_PATTERN, "\n"
    )
    normalized = F.regexp_replace(normalized, r"[^\p{L}\p{N}&\n]+", "")
    for variant, canonical in _SPELLING_VARIANTS.items():
        normalized = F.replace(normalized, F.lit(variant), F.lit(canonical))
    return normalized


def find_licenses(
    documents: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Add `licenses` and `whole_text_license` by joining to a license catalogue on text digests.

    `whole_text_license` is the license matching the entire text, as with a LICENSE file. `licenses` is a
    sorted array that also includes matches of an entire paragraph or line, as with a notice in an article.

    All input rows and columns are preserved, except columns that the results overwrite. Null and empty
    texts match nothing, and long texts are not truncated. Ids may be null or duplicated, and duplicate
    rows get identical results. Catalogue rows containing a null are ignored. If several entries have the
    same normalized text, all are listed and `whole_text_license` is the first alphabetically.
    """
    catalogue = (
        built_in_licenses(documents.sparkSession) if catalogue is None else catalogue
    )
    normalized_catalogue = catalogue.select(
        "license",
        F.replace(normalize_license_text("text"), F.lit("\n")).alias("wording"),
    )
    known_digests = save(
        _with_digests(normalized_catalogue.filter("license IS NOT NULL")).distinct()
    )

    passages_sql = r"concat(array(lines), split(lines, '\n\n'), split(lines, '\n'))"
    passages = (
        documents.select(
            "doc_id", text_hash(), normalize_license_text("text").alias("lines")
        )
        .selectExpr(
            "doc_id", "text_hash", f"posexplode({passages_sql}) AS (part, passage)"
        )
        .selectExpr(
            "doc_id",
            "text_hash",
            "part = 0 AS is_whole",
            r"replace(passage, '\n') AS wording",
        )
    )
    candidates = bloom_semi_join(_with_digests(passages), known_digests, "short_digest")
    matches = lookup(
        candidates,
        known_digests.rows.drop("short_digest"),
        "digest",
        table_size=known_digests.size,
        spread_by=["doc_id"],
    )
    findings = matches.groupBy("doc_id", "text_hash").agg(
        F.expr("sort_array(collect_set(license)) AS licenses"),
        F.expr("min(IF(is_whole, license, NULL)) AS whole"),
    )
    licenses = F.coalesce("licenses", F.array())
    return unpack_rows(
        join_findings(documents, findings),
        licenses=licenses,
        whole_text_license=F.col("whole"),
    )


def _with_digests(df: DataFrame) -> DataFrame:
    """Hash each non-empty `wording`. The cheap `short_digest` filters out most passages before the SHA-256 `digest` is needed."""
    digest_exprs = (
        "xxhash64(wording) AS short_digest",
        "unhex(sha2(wording, 256)) AS digest",
    )
    return df.filter("wording != ''").selectExpr("* EXCEPT (wording)", *digest_exprs)
