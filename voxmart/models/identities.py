"""Entity resolution: find author names that likely refer to the same person, as merge candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmart.functions.members import (
    UNKNOWN_AUTHOR,
    conform_author_name,
    with_metadata_fields,
)
from voxmart.functions.parsing import ascii_lower
from voxmart.operators.components import connected_components
from voxmart.operators.skew import lookup
from voxmart.runtime.scratch import save


def name_variants(staged: DataFrame) -> DataFrame:
    """Find author names that differ from another only in case, accents, Unicode form or whitespace.

    Returns each such `author_name` with its `staging_rows`, the number of `variants` of the name,
    and the `usual_name`: the most frequent variant, with ties going to the name that sorts first.
    """
    normalized_name = (
        r"trim(regexp_replace(author_name, r'[\s\p{Z}]+', ' ')) COLLATE UNICODE_CI_AI"
    )
    # Aggregate first so the windows process one row per variant, regardless of its staged row count.
    window = f"PARTITION BY {normalized_name}"
    return (
        staged.groupBy(conform_author_name().alias("author_name"))
        .agg(F.expr("count(1) AS staging_rows"))
        .selectExpr(
            "*",
            f"count(1) OVER ({window}) AS variants",
            f"min(struct(-staging_rows, author_name)) OVER ({window}) AS usual",
        )
        .filter("variants > 1")
        .selectExpr("* EXCEPT (usual)", "usual.author_name AS usual_name")
    )


def identity_groups(staged: DataFrame) -> DataFrame:
    """Group authors that are transitively connected by shared contacts.

    Returns each author that has a contact, with the minimum name in their group as `group_name`,
    the `group_size` and their own number of `contacts`. Authors sharing a contact are linked to one
    hub author rather than pairwise, so a widely shared address adds only one edge per author.
    """
    author_contacts = save(
        with_metadata_fields(staged, "contact", trimmed=True)
        .select(
            conform_author_name().alias("author_name"),
            ascii_lower("contact").alias("contact"),
        )
        .filter(f"contact IS NOT NULL AND author_name != '{UNKNOWN_AUTHOR}'")
        .distinct()
    )
    hubs = author_contacts.rows.groupBy("contact").agg(
        F.expr("min(author_name) AS hub"), F.expr("count(1) AS authors")
    )
    edges = lookup(
        author_contacts.rows,
        hubs.filter("authors > 1"),
        "contact",
        table_size=author_contacts.size,
        spread_by=["author_name"],
    )
    labels = connected_components(edges.selectExpr("author_name AS a", "hub AS b"))

    groups = labels.rows.groupBy("component").agg(
        F.expr("min(node) AS lowest"), F.expr("count(1) AS members")
    )
    memberships = lookup(
        labels.rows, groups, "component", table_size=labels.size, spread_by=["node"]
    )
    return (
        author_contacts.rows.groupBy("author_name")
        .agg(F.expr("count(1) AS contacts"))
        .join(
            memberships.withColumnRenamed("node", "author_name"), "author_name", "left"
        )
        .selectExpr(
            "author_name",
            "coalesce(lowest, author_name) AS group_name",
            "coalesce(members, 1) AS group_size",
            "contacts",
        )
    )
