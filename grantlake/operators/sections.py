"""Split the documents' full-text descriptions into sections by heading."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlake.operators.current import current_documents


def _parts(description: Column) -> Column:
    """Return the description's headings and paragraphs, each with its language and a section start flag."""
    return F.transform(
        description["parts"],
        lambda part, position: part.withField("lang", description["lang"]).withField(
            "opens", (part["name"] == "heading") | (position == 0)
        ),
    )


def description_sections(bronze: DataFrame) -> DataFrame:
    """Return the ``heading`` and ``body`` of each section of each current document, numbered from 0.

    A section ends at the next heading or the end of its description. Paragraphs before the first heading form a
    section with a null heading. The text is shuffled only once, to select the current versions.
    """
    parts = F.posexplode(F.flatten(F.transform("descriptions", _parts))).alias(
        "position", "part"
    )
    section_count = F.count_if("opens").over(
        Window.partitionBy("filename").orderBy("position")
    )
    return (
        current_documents(bronze, "descriptions")
        .select("filename", parts)
        .select("filename", "position", "part.*")
        .withColumns(
            {
                "section_no": (section_count - 1).cast("int"),
                "paragraph": F.expr("IF(name = 'p', text, NULL)"),
            }
        )
        .groupBy("filename", "section_no", "lang")
        .agg(
            F.max(F.when(F.col("name") == "heading", F.col("text"))).alias("heading"),
            F.count("paragraph").cast("int").alias("n_paragraphs"),
            F.expr(r"listagg(paragraph, '\n') WITHIN GROUP (ORDER BY position)").alias(
                "body"
            ),
        )
    )
