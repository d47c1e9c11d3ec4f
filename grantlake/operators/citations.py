"""Citation graph analysis. Citations are merged across all versions of a document."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.algorithms import graph
from grantlake.core.ordering import assign_ordered_ids
from grantlake.core.partitioning import skew_join
from grantlake.core.scratch import materialize
from grantlake.functions.dates import parse_compact_date
from grantlake.operators.bibliography import subclasses
from grantlake.operators.documents import well_formed_documents
from grantlake.operators.topic_lists import positive_entries


def _citation_pairs(bronze: DataFrame) -> DataFrame:
    """Return distinct (``citing``, ``cited``) pairs; ``cited`` is null for a version citing no other document."""
    non_self_citations = F.filter(
        "citations", lambda citation: citation["text"] != F.col("doc_number")
    )
    return (
        well_formed_documents(bronze, "doc_number", "citations")
        .filter("doc_number IS NOT NULL")
        .select(
            F.col("doc_number").alias("citing"),
            F.inline_outer(non_self_citations).alias("cited", "category"),
        )
        .groupBy("citing", "cited")
        .agg(F.bool_or(F.col("category").eqNullSafe("X")).alias("is_x"))
    )


def citation_totals(bronze: DataFrame) -> DataFrame:
    """Count incoming and outgoing citations per publication number, including numbers not in the lake.

    Category X marks prior art that by itself puts the citing invention's novelty in doubt.
    """
    is_citing = F.col("is_citing")
    return (
        _citation_pairs(bronze)
        .selectExpr(
            "cited",
            "is_x",
            "stack(2, citing, true, cited, false) AS (doc_number, is_citing)",
        )
        .filter("doc_number IS NOT NULL")
        .groupBy("doc_number")
        .agg(
            F.bool_or(is_citing).alias("in_lake"),
            F.count_if(~is_citing).alias("n_cited_by"),
            F.count_if(~is_citing & F.col("is_x")).alias("n_cited_as_x"),
            F.count_if(is_citing & F.isnotnull("cited")).alias("n_cites"),
        )
    )


def compute_pagerank(
    bronze: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each publication's PageRank from the citations between publications in the lake."""
    citations = materialize(_citation_pairs(bronze).drop("is_x"))
    # Use integer join keys in the iterations, as they are much cheaper to shuffle and compare than strings.
    nodes = assign_ordered_ids(
        citations.select(F.col("citing").alias("doc_number")), "node"
    )
    edges = materialize(
        skew_join(citations, nodes.toDF("cited", "target"), "cited")
        .join(nodes.toDF("citing", "node"), "citing")
        .select("node", "target")
    )
    in_degrees = edges.groupBy(F.col("target").alias("node")).count()
    return (
        graph.page_rank(nodes, edges, iterations, damping)
        .join(nodes, "node")
        .join(in_degrees, "node", "left")
        .select("doc_number", "score", F.zeroifnull("count").alias("n_cited_by"))
    )


def _document_node(filename_col: str) -> Column:
    return F.concat(F.lit("D"), filename_col)


def _number_node(number_col: str) -> Column:
    return F.concat(F.lit("N"), number_col)


def _citation_edges(doc_numbers: DataFrame, citations: DataFrame) -> DataFrame:
    """Build edges that connect each document to the documents it cites by a path of total length 1.

    A publication number shared by several documents becomes an intermediate node, avoiding a many-to-many join.
    """
    unique_filename = F.when(F.count("*") == 1, F.min("filename"))
    number_lookup = materialize(
        doc_numbers.groupBy("number").agg(unique_filename.alias("only_bearer"))
    )
    citing_edges = skew_join(citations, number_lookup, "number").select(
        _document_node("filename").alias("node"),
        F.coalesce(_document_node("only_bearer"), _number_node("number")).alias(
            "target"
        ),
        F.lit(1).alias("length"),
    )
    shared_number_edges = skew_join(
        doc_numbers, number_lookup.filter("only_bearer IS NULL"), "number"
    ).select(
        _number_node("number").alias("node"),
        _document_node("filename").alias("target"),
        F.lit(0).alias("length"),
    )
    return materialize(citing_edges.unionByName(shared_number_edges))


def find_prior_art(bronze: DataFrame, list_lines: DataFrame) -> DataFrame:
    """Return the documents reachable from each positive list via citations, with the minimum number of ``hops``."""
    numbers = materialize(
        well_formed_documents(bronze, "doc_number", "citations")
        .selectExpr(
            "filename",
            "posexplode(array_prepend(citations.text, doc_number)) AS (position, number)",
        )
        .selectExpr("filename", "number", "position = 0 AS is_own")
        .distinct()
    )
    doc_numbers = numbers.filter("is_own")
    citations = numbers.filter("NOT is_own")
    sources = (
        positive_entries(list_lines)
        .join(doc_numbers, "filename", "left_semi")
        .withColumn("node", _document_node("filename"))
    )
    return (
        graph.shortest_distances(
            sources, _citation_edges(doc_numbers, citations), "list_name"
        )
        .filter(F.col("node").startswith("D"))
        .selectExpr("list_name", "substr(node, 2) AS filename", "distance AS hops")
    )


def subclass_flows(bronze: DataFrame) -> DataFrame:
    """Count citations between technical subclasses, with the mean lag in days between the filing dates.

    A publication is assigned the subclass of its first classification, and is excluded if it has none. If its
    versions differ in subclass or filing date, the minimum of each is used.
    """
    versions = materialize(
        well_formed_documents(
            bronze, "doc_number", "citations", "classifications", "filing_date"
        ).select(
            "doc_number",
            F.get(subclasses(), 0).alias("subclass"),
            parse_compact_date("filing_date").alias("filed_on"),
            F.array_remove("citations.text", F.col("doc_number")).alias("cites"),
        )
    )
    publications = materialize(
        versions.groupBy("doc_number")
        .agg(F.min("subclass").alias("subclass"), F.min("filed_on").alias("filed_on"))
        .filter("subclass IS NOT NULL")
    )
    edges = versions.select(
        F.col("doc_number").alias("citing"), F.explode("cites").alias("cited")
    ).distinct()
    return (
        skew_join(
            edges,
            publications.toDF("cited", "cited_subclass", "cited_filed_on"),
            "cited",
        )
        .join(
            publications.toDF("citing", "citing_subclass", "citing_filed_on"), "citing"
        )
        .groupBy("citing_subclass", "cited_subclass")
        .agg(
            F.count("*").alias("n_citations"),
            F.avg(F.datediff("citing_filed_on", "cited_filed_on")).alias(
                "mean_lag_days"
            ),
        )
    )
