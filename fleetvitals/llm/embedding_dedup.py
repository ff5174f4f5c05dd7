"""Near-duplicate detection for embeddings by cosine similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.llm.subspace_join import TILE_BYTES, find_cosine_links
from fleetvitals.llm.vectors import is_finite
from fleetvitals.operators.components import connected_components
from fleetvitals.workspace import materialize


def group_duplicate_embeddings(
    embeddings: DataFrame, min_cosine: float, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each id in ``embeddings(vec_id, embedding)``.

    Two vectors are linked if and only if their double-precision cosine similarity is at least ``min_cosine``.
    ``n_links`` counts a vector's direct links, ``component_id`` is the smallest id in its connected component, and
    ``kept`` is true for that id. Identical vectors are always linked and are deduplicated before the search.

    A vector that is null, empty or all zeros, or contains a null or non-finite value, is invalid and has no links.
    Shorter vectors are treated as zero-padded. Rows with the same id are reduced to their minimum valid vector, and
    rows with a null id are dropped. Other columns are ignored, and empty input produces empty output.
    """
    is_valid = is_finite("embedding") & F.exists("embedding", lambda x: x != 0)
    vectors_by_id = (
        embeddings.filter(F.isnotnull("vec_id"))
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(F.when(is_valid, F.col("embedding"))).alias("embedding"))
    )
    vectors = materialize(vectors_by_id, "vectors")
    valid_vectors = vectors.filter(F.isnotnull("embedding"))
    distinct = valid_vectors.groupBy("embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("weight")
    )
    distinct = materialize(distinct, "distinct-vectors")

    links = materialize(
        find_cosine_links(distinct, min_cosine, tile_bytes), "vector-links"
    )
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(
        links.select(F.col("node").alias("src"), F.col("root").alias("dst"))
    )
    linked_nodes = materialize(degrees.join(components, "node"), "linked-vectors")

    component_id = F.coalesce("component", "node")
    return (
        vectors.join(
            materialize(distinct.filter("weight > 1"), "copied-vectors"),
            "embedding",
            "left",
        )
        .select(
            "vec_id",
            F.coalesce("node", "vec_id").alias("node"),
            F.zeroifnull(F.col("weight") - 1).alias("twins"),
        )
        .join(linked_nodes, "node", "left")
        .select(
            "vec_id",
            (F.col("twins") + F.zeroifnull("links")).alias("n_links"),
            component_id.alias("component_id"),
            (component_id == F.col("vec_id")).alias("kept"),
        )
    )
