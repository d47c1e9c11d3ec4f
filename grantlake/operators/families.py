"""Group documents into patent families by shared priority claims."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.algorithms.components import connected_components
from grantlake.core.partitioning import skew_join
from grantlake.core.ranking import first_per_group
from grantlake.core.scratch import materialize
from grantlake.functions.rules import title_in
from grantlake.operators.current import current_documents
from grantlake.operators.documents import well_formed_documents


def assign_extended_families(bronze: DataFrame) -> DataFrame:
    """Group documents that are linked, directly or transitively, by shared priority claims.

    Claims are modelled as graph nodes, so a widely shared claim needs only one edge per document. Claims from
    all versions of a document are included, and ``family_id`` is the minimum filename in the family.
    """
    # Prefix node IDs so documents and claims cannot collide. A document without claims gets a self-loop.
    document_node = F.concat(F.lit("D"), "filename")
    claim_node = F.concat(F.lit("C"), "claim")
    edges = (
        well_formed_documents(bronze, "priority_claims")
        .withColumn("claim", F.explode_outer("priority_claims"))
        .select(
            document_node.alias("a"), F.coalesce(claim_node, document_node).alias("b")
        )
    )
    members = (
        connected_components(edges)
        .filter(F.col("node").startswith("D"))
        .selectExpr("substr(node, 2) AS filename", "component")
    )
    families = members.groupBy("component").agg(
        F.min("filename").alias("family_id"), F.count("*").alias("family_size")
    )
    return skew_join(members, materialize(families), "component").drop("component")


def impute_titles_from_family(bronze: DataFrame) -> DataFrame:
    """Impute missing English titles of current documents from a family member, where one is available.

    Family members describe the same invention, so the imputed title makes the document searchable in English.
    The donor (``lender``) is the member with the minimum filename among those with an English title.
    """
    titles = current_documents(bronze, "titles").select(
        "filename", title_in("en").alias("title")
    )
    members = materialize(assign_extended_families(bronze).join(titles, "filename"))
    donors = first_per_group(
        members.filter("title IS NOT NULL"), ["family_id"], ["filename"]
    )
    untitled = members.filter("title IS NULL").select(
        "filename", "family_id", "family_size"
    )
    lookup = materialize(donors.selectExpr("family_id", "filename AS lender", "title"))
    return skew_join(untitled, lookup, "family_id").select(
        "filename", "family_id", "family_size", "lender", "title"
    )
