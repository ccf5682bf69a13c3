"""Entity resolution for company name variants, which a name-keyed dimension treats as distinct."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    nullif,
    regexp_replace,
    struct,
    translate,
)

from meterhouse.operators.components import connected_components
from meterhouse.operators.joins import join_lookup
from meterhouse.operators.near_matches import find_single_edit_edges
from meterhouse.sources.scratch import materialize

# Fuzzy matching on shorter names produces too many false positives.
MIN_LENGTH_FOR_TYPOS = 8


def normalize_company_name(name_col: str) -> Column:
    """Lowercase a name and strip whitespace and punctuation. Non-ASCII characters are unchanged."""
    stripped = regexp_replace(name_col, r"[\p{ASCII}&&[^A-Za-z0-9]]", "")
    return translate(stripped, ascii_uppercase, ascii_lowercase)


def cluster_company_names(users: DataFrame) -> DataFrame:
    """Return each company name with its cluster size and canonical (most common) spelling.

    Two names match if their normalized forms are equal, or meet the minimum length and are one
    edit apart. Matches are transitive.
    """
    names = materialize(
        users.groupBy("company_name")
        .agg(count("*").alias("n_users"))
        .withColumn("form", normalize_company_name("company_name"))
    )
    candidates = (
        names.select("form").filter(length("form") >= MIN_LENGTH_FOR_TYPOS).distinct()
    )
    components = connected_components(find_single_edit_edges(candidates)).toDF(
        "form", "root"
    )

    # Punctuation-only names use the raw name as the key, which cannot collide with a normalized one.
    cluster_key = coalesce("root", nullif("form", lit("")), "company_name")
    members = join_lookup(names, components, "form", "left", spread_by="company_name")
    members = members.withColumn("cluster", cluster_key)
    clusters = members.groupBy("cluster").agg(
        F.min(struct(-col("n_users"), "company_name"))["company_name"].alias(
            "canonical_name"
        ),
        count("*").alias("cluster_names"),
        F.sum("n_users").alias("cluster_users"),
    )
    return join_lookup(
        members, materialize(clusters), "cluster", spread_by="company_name"
    ).select(
        "company_name", "n_users", "canonical_name", "cluster_names", "cluster_users"
    )
