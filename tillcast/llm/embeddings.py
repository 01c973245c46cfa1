"""Near-duplicate vector detection: multi-index hashing finds candidates, and exact cosine similarity verifies them.

The Hamming tables store only binary codes. Original vectors are fetched for the few rows with a nearby code in their
bucket, and each task returns link counts and spanning edges instead of pairs. Three optimisations keep large groups
cheap:

- identical vectors are deduplicated before the search;
- vectors within half the threshold angle of a common centroid are all linked, by the triangle inequality, so the
  members of such a clique are counted and compared only with vectors outside it;
- an oversized bucket is split into partitions, and each pair of partitions forms a tile of bounded size.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.errors import InputError, require_columns, require_count
from tillcast.llm.arrays import (
    from_list_array,
    owners,
    chunk_by_size,
    concat_ranges,
    to_list_array,
)
from tillcast.llm.components import connected_components, label_components
from tillcast.llm.expressions import fingerprint
from tillcast.llm.quantisation import Quantiser, l2_normalise
from tillcast.llm.sampling import hash_sample
from tillcast.runtime import materialize

_BUCKET_KEY = ["dimension", "table", "key"]
_TILE_KEY = [*_BUCKET_KEY, "low_part", "high_part"]
_NO_CLIQUE = 0
_PARTS_PER_CLIQUE = 2**32
_CLIQUE_SAMPLES = 8
# Prevents rounding errors from including a vector that lies just outside a clique.
_CLIQUE_MARGIN = 1e-9


@dataclass(frozen=True)
class CosineRule:
    """Configuration for linking vectors whose cosine similarity is at least ``cosine``.

    The index is fitted on a hash-based sample of at most ``sample_size`` distinct vectors, then populated with every
    vector. ``recall`` is the target recall for pairs exactly at the threshold; closer pairs have higher recall. The
    index aims for about ``bucket_rows`` rows per bucket in at most ``max_tables`` tables. Each partition of a tile is
    limited to roughly ``tile_rows`` rows.
    """

    cosine: float = 0.9
    recall: float = 0.99
    sample_size: int = 4096
    bucket_rows: int = 256
    max_tables: int = 128
    tile_rows: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.cosine < 1 and 0 < self.recall < 1):
            raise InputError(
                "The cosine and the recall must lie strictly between 0 and 1."
            )
        for name in ("sample_size", "bucket_rows", "max_tables", "tile_rows"):
            require_count(getattr(self, name), name.replace("_", " "))


def link_embeddings(
    embeddings: DataFrame, rule: CosineRule = CosineRule()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the component's smallest id) and ``kept`` for each input row.

    Pairs below the threshold are never linked; pairs exactly at it may be. An ``embedding`` that is null, empty or all
    zeros, or has a null or non-finite element, is never linked. Vectors of different dimensions are not linked to each
    other. A row with a null id has no links and is kept. Rows with a duplicate id count as separate vectors but share
    one component. Other columns are ignored, and empty input produces empty output.
    """
    rows = _select_id_and_vector(embeddings)
    grouped = rows.where("usable").groupBy("embedding")
    vectors = grouped.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    vectors = materialize(vectors.withColumn("number", F.monotonically_increasing_id()))
    quantiser, centroids = _fit_index(vectors, rule)
    coded = materialize(_encode_vectors(vectors, quantiser, centroids, rule.cosine))
    links = materialize(
        _find_tile_links(coded, quantiser, rule).unionByName(_find_clique_links(coded))
    )

    link_counts = links.groupBy("number").agg(F.sum("n_links").alias("n_links"))
    vector_links = coded.select(
        "number", "first_id", fingerprint("embedding").alias("vector_id")
    ).join(link_counts, "number")
    rows = rows.select(
        "vec_id", F.when(F.col("usable"), fingerprint("embedding")).alias("vector_id")
    )
    rows = materialize(
        rows.join(materialize(vector_links), "vector_id", "left").select(
            "vec_id", "first_id", "n_links"
        )
    )
    edges = rows.select("vec_id", "first_id").union(links.select("first_id", "root_id"))
    labels = connected_components(edges.where(F.col("vec_id") != F.col("first_id")))
    component_id = F.coalesce("component_id", "vec_id")
    return rows.join(labels, F.col("vec_id") == F.col("node"), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def count_exact_links(
    embeddings: DataFrame,
    is_query: Column,
    cosine: float = 0.9,
    block_bytes: int = 2**24,
) -> DataFrame:
    """Return ``vec_id`` and the exact ``n_links`` of valid rows matching ``is_query``, as ground truth for recall.

    The queries are broadcast in blocks of about ``block_bytes``, and each block is compared with all rows.
    """
    vectors = _select_id_and_vector(embeddings).where("usable")
    queries = vectors.where(is_query)
    n_blocks = math.ceil(
        (queries.agg(F.sum(8 * F.size("embedding"))).first()[0] or 1) / block_bytes
    )
    query_blocks = (
        queries.where(F.pmod(F.xxhash64("vec_id"), n_blocks) == i).toArrow()
        for i in range(n_blocks)
    )
    return reduce(
        DataFrame.union,
        (_count_links(vectors, block, cosine) for block in query_blocks),
    )


def _count_links(vectors: DataFrame, queries: pa.Table, cosine: float) -> DataFrame:
    queries_bc = vectors.sparkSession.sparkContext.broadcast(queries)

    def count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dims = np.diff(from_list_array(queries_bc.value["embedding"])[1])
        query_matrix = _to_unit_matrix(
            queries_bc.value["embedding"], dims.max(initial=1)
        )
        counts = np.zeros(len(dims), int)
        for batch in batches:
            for chunk in chunk_by_size(np.full(len(batch), len(query_matrix)), 2**22):
                candidates = batch["embedding"][chunk]
                is_similar = (
                    query_matrix @ _to_unit_matrix(candidates, query_matrix.shape[1]).T
                    >= cosine
                )
                counts += (
                    is_similar
                    & (dims[:, None] == candidates.value_lengths().to_numpy())
                ).sum(axis=1)
        yield pa.record_batch(
            {"vec_id": queries_bc.value["vec_id"].combine_chunks(), "close": counts}
        )

    partial_counts = vectors.select("embedding").mapInArrow(
        count_neighbours, "vec_id long, close long"
    )
    link_counts = materialize(
        partial_counts.groupBy("vec_id").agg((F.sum("close") - 1).alias("n_links"))
    )
    queries_bc.destroy()
    return link_counts


def _select_id_and_vector(embeddings: DataFrame) -> DataFrame:
    require_columns(embeddings, ("vec_id", "embedding"), "the embeddings")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    # Adding 0 turns -0.0 into 0.0, so that grouping and hashing agree on which vectors are equal.
    vector = F.transform(
        "embedding", lambda value: value + F.lit(0).cast("float")
    ).alias("embedding")
    return embeddings.select(
        F.col("vec_id").cast("long"),
        vector,
        F.coalesce(is_valid, F.lit(False)).alias("usable"),
    )


def _to_unit_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Return the vectors as a matrix of L2-normalised rows.

    Vectors of a different dimension are truncated or zero-padded, only so that they can be encoded.
    """
    values, offsets = from_list_array(vectors)
    positions = concat_ranges(0, np.diff(offsets))
    matrix = np.zeros((len(vectors), dimension))
    in_bounds = positions < dimension
    matrix[owners(offsets)[in_bounds], positions[in_bounds]] = values[in_bounds]
    return l2_normalise(matrix)


def _fit_index(vectors: DataFrame, rule: CosineRule) -> tuple[Quantiser, np.ndarray]:
    """Fit the quantiser and clique centroids. Each near-duplicate group in the sample counts once toward the rotation."""
    sample = hash_sample(
        vectors.select("embedding"), rule.sample_size, "embedding"
    ).toArrow()["embedding"]
    dim_counts = Counter(np.diff(from_list_array(sample)[1]).tolist())
    remaining = (
        _to_unit_matrix(sample, dim_counts.most_common(1)[0][0])
        if dim_counts
        else np.ones((1, 1))
    )
    leaders = []
    centroids = [np.zeros(remaining.shape[1])]
    while len(remaining):
        leaders.append(remaining[0].copy())
        is_similar = remaining[1:] @ remaining[0] >= rule.cosine
        if is_similar.sum() >= _CLIQUE_SAMPLES:
            centroids.append(remaining[1:][is_similar].mean(axis=0))
        remaining = remaining[1:][~is_similar] if is_similar.any() else remaining[1:]
    n_buckets = vectors.count() / rule.bucket_rows
    quantiser = Quantiser.fit(
        np.array(leaders),
        n_buckets,
        rule.cosine,
        rule.recall,
        rule.max_tables,
        rule.seed,
    )
    return quantiser, l2_normalise(np.array(centroids))


def _encode_vectors(
    vectors: DataFrame, quantiser: Quantiser, centroids: np.ndarray, cosine: float
) -> DataFrame:
    """Add each vector's ``code``, ``keys`` and ``clique`` (the first centroid within half the threshold angle).

    Centroid 0 is a sentinel that matches no vector, so clique 0 means no clique.
    """
    dimension = centroids.shape[1]
    half_angle_cosine = math.sqrt((1 + cosine) / 2) + _CLIQUE_MARGIN

    def encode(batch: pa.Array) -> pa.Array:
        unit_vecs = _to_unit_matrix(batch, dimension)
        codes = quantiser.encode(unit_vecs)
        in_clique = (unit_vecs @ centroids.T >= half_angle_cosine) & (
            batch.value_lengths().to_numpy() == dimension
        )[:, None]
        columns = [
            _matrix_to_list_array(codes),
            _matrix_to_list_array(quantiser.keys(codes)),
            in_clique.argmax(axis=1),
        ]
        return pa.StructArray.from_arrays(columns, ["code", "keys", "clique"])

    index = F.arrow_udf(
        encode, "struct<code array<long>, keys array<long>, clique long>"
    )("embedding")
    indexed = vectors.withColumns({"dimension": F.size("embedding"), "index": index})
    return indexed.select(*vectors.columns, "dimension", "index.*")


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _find_clique_links(coded: DataFrame) -> DataFrame:
    """Count the links that need no search: those to a vector's exact duplicates and to the rest of its clique."""
    cliques = coded.where(F.col("clique") != _NO_CLIQUE).groupBy("clique")
    # Safe to broadcast: there are at most sample_size / _CLIQUE_SAMPLES cliques.
    cliques = F.broadcast(
        cliques.agg(
            F.sum("copies").alias("members"), F.min("first_id").alias("root_id")
        )
    )
    n_links = F.coalesce("members", "copies") - 1
    root_id = F.coalesce("root_id", "first_id")
    joined = coded.join(cliques, "clique", "left")
    return joined.select(
        "number", "first_id", n_links.alias("n_links"), root_id.alias("root_id")
    )


def _tiles(coded: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate each code to every tile it belongs to. A bucket within ``tile_rows`` and without cliques is one tile."""

    def part_id(clique: Column, salt: Column) -> Column:
        return clique * _PARTS_PER_CLIQUE + salt

    entries = coded.select(
        "number",
        "code",
        "clique",
        "dimension",
        F.posexplode("keys").alias("table", "key"),
    )
    part_counts = entries.groupBy(*_BUCKET_KEY, "clique").agg(
        F.ceil(F.count("*") / tile_rows).alias("count")
    )
    parts = F.transform(
        F.sequence(F.lit(0), F.col("count") - 1),
        lambda salt: part_id(F.col("clique"), salt),
    )
    layouts = part_counts.groupBy(_BUCKET_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("clique", parts))).alias("parts")
    )
    layouts = materialize(
        layouts.where(
            F.flatten(F.map_values("parts")) != F.array(F.lit(0).cast("long"))
        )
    )

    clique = F.col("clique")
    part = F.coalesce(
        part_id(
            clique, F.pmod(F.xxhash64("number"), F.array_size(F.col("parts")[clique]))
        ),
        F.lit(0),
    )
    partner_parts = F.map_filter(
        "parts",
        lambda other_clique, _: (other_clique != clique) | (other_clique == _NO_CLIQUE),
    )
    partners = F.coalesce(F.flatten(F.map_values(partner_parts)), F.array(F.lit(0)))
    paired = (
        entries.join(layouts, _BUCKET_KEY, "left")
        .withColumn("part", part)
        .withColumn("partner", F.explode(partners))
    )
    part_cols = F.least("part", "partner").alias("low_part"), F.greatest(
        "part", "partner"
    ).alias("high_part")
    return paired.select(*_BUCKET_KEY, *part_cols, "part", "number", "code")


def _find_tile_links(
    coded: DataFrame, quantiser: Quantiser, rule: CosineRule
) -> DataFrame:
    """Return each linked vector's link count and connected component root id within each tile."""

    def select_candidates(tile: pa.Table) -> pa.Table:
        low_rows, high_rows, is_candidate = _find_candidate_pairs(tile, quantiser)
        return tile.take(
            np.union1d(
                low_rows[is_candidate.any(axis=1)], high_rows[is_candidate.any(axis=0)]
            )
        )

    def rerank(tile: pa.Table) -> pa.Table:
        low_rows, high_rows, is_candidate = _find_candidate_pairs(tile, quantiser)
        unit_vecs = _to_unit_matrix(tile["embedding"], tile["dimension"][0].as_py())
        copies = tile["copies"].to_numpy()
        low_idx, high_idx = np.nonzero(
            is_candidate & (unit_vecs[low_rows] @ unit_vecs[high_rows].T >= rule.cosine)
        )
        src, dst = low_rows[low_idx], high_rows[high_idx]
        n_links = np.bincount(src, copies[dst], len(tile)) + np.bincount(
            dst, copies[src], len(tile)
        )
        root_ids = tile["first_id"].take(label_components(len(tile), src, dst))
        links = tile.select(["number", "first_id"]).append_column(
            "n_links", pa.array(n_links.astype(np.int64))
        )
        return links.append_column("root_id", root_ids).filter(n_links > 0)

    tiles = _tiles(coded, rule.tile_rows)
    candidates = tiles.groupBy(_TILE_KEY).applyInArrow(select_candidates, tiles.schema)
    with_vectors = candidates.join(
        coded.select("number", "first_id", "copies", "embedding"), "number"
    )
    return with_vectors.groupBy(_TILE_KEY).applyInArrow(
        rerank, "number long, first_id long, n_links long, root_id long"
    )


def _find_candidate_pairs(
    tile: pa.Table, quantiser: Quantiser
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two partitions and a mask of their candidate pairs.

    A pair is a candidate if its codes are within the Hamming radius and share no bucket in an earlier table.
    """
    codes = from_list_array(tile["code"])[0].reshape(len(tile), -1)
    parts = tile["part"].to_numpy()
    table_idx, low_part, high_part = (
        tile[name][0].as_py() for name in ("table", "low_part", "high_part")
    )
    low_rows = np.flatnonzero(parts == low_part)
    high_rows = np.flatnonzero(parts == high_part)
    is_candidate = quantiser.within_radius(codes[low_rows], codes[high_rows])
    if low_part == high_part:
        is_candidate = np.triu(is_candidate, 1)
    if is_candidate.any():
        for keys in quantiser.keys(codes).T[:table_idx]:
            is_candidate &= keys[low_rows, None] != keys[high_rows]
    return low_rows, high_rows, is_candidate
