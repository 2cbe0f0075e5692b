"""Generate candidate pairs of similar shingle sets by prefix filtering within size-banded tiles.

A tile groups the sets of one size band, and neighboring larger sets, whose prefix contains a given shingle. Two
similar sets always share a tile (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).
Large tiles are split into cells of bounded size. Within a cell, bitmap signatures give an upper bound on each
overlap, so only pairs that could meet the similarity threshold are emitted as rows.

Each set has a `label`, and sets with the same label are not compared. Sets with a tile's most frequent label are
paired only with sets outside that label, so a known cluster of near duplicates costs one row per member.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import segments
from tillhouse.llm.shingles import SimilarityConfig, overlap_bounds
from tillhouse.llm.steps import arrow_schema, hint_shuffle_hash, record_batch, stored
from tillhouse.sources.scratch import release_scratch_tables

# A cell holds two chunks of about this many sets each.
SETS_PER_CHUNK = 256

_CANDIDATE_SCHEMA = "src long, dst long, has_more boolean"
_MEMBER_COLUMNS = ("node", "label", "size", "place", "leads", "chunk", "bitmap")


def _build_shingle_postings(
    sets: DataFrame, labels: DataFrame | None, shingle_col: str
) -> DataFrame:
    """Explode shingles into postings with a `key` and position (`place`), keeping the few shared across labels."""
    labeled_sets = (
        sets.withColumn("label", F.lit(None))
        if labels is None
        else sets.join(hint_shuffle_hash(labels), "node", "left")
    )
    label = F.coalesce("label", "node").alias("label")
    exploded_shingles = F.posexplode(shingle_col).alias("place", "key")
    postings = labeled_sets.select(
        "node", label, "size", "bands", "lead_length", exploded_shingles
    )
    keys = postings.groupBy("key").agg(
        (F.min("label") != F.max("label")).alias("is_contested")
    )
    return stored(
        postings.join(
            hint_shuffle_hash(stored(keys.where("is_contested"))), "key", "left_semi"
        )
    )


def _build_tile_entries(postings: DataFrame) -> DataFrame:
    """Build one tile entry per posting and band. `leads` marks entries whose set may be the smaller of a pair."""
    banded = postings.withColumn("band", F.explode("bands"))
    can_be_smaller = (F.col("band") == F.array_max("bands")) & (
        F.col("place") < F.col("lead_length")
    )
    tile = F.xxhash64("key", "band").alias("tile")
    return banded.select(
        tile, "band", "node", "label", "size", "place", can_be_smaller.alias("leads")
    )


def _find_mixed_label_tiles(entries: DataFrame, chunk_sets: int) -> DataFrame:
    """Return mixed-label tiles with their most frequent label (`main_label`) and chunk counts for it and the rest.

    Tiles with identical members are deduplicated, keeping the one for the earliest shingle.
    """
    label_stats = entries.groupBy("tile", "label").agg(
        F.count("*").alias("sets"),
        F.bit_xor(F.xxhash64("node", "band")).alias("members"),
        F.sum("place").alias("places"),
        F.bool_or("leads").alias("leads"),
    )
    tiles = label_stats.groupBy("tile").agg(
        F.max_by("label", F.struct("sets", "label")).alias("main_label"),
        F.ceil(F.max("sets") / chunk_sets).alias("main_chunks"),
        F.ceil((F.sum("sets") - F.max("sets")) / chunk_sets).alias("outside_chunks"),
        F.bit_xor("members").alias("members"),
        F.sum("places").alias("places"),
        F.bool_or("leads").alias("leads"),
    )
    earliest = F.min(
        F.struct("places", "tile", "main_label", "main_chunks", "outside_chunks")
    ).alias("earliest")
    return (
        tiles.where("leads AND outside_chunks > 0")
        .groupBy("members")
        .agg(earliest)
        .select("earliest.*")
    )


def _build_cells(members: DataFrame, exhaustive: bool) -> DataFrame:
    """Group `members` into cells. If exhaustive, pair each chunk outside the main label with itself and all others."""
    n_outside_chunks = F.col("outside_chunks")
    n_chunks = F.col("outside_chunks") + F.col("main_chunks")
    member_hash = F.xxhash64("node", "tile")
    chunk = F.col("chunk")
    if exhaustive:
        is_main = F.col("label") == F.col("main_label")
        chunk_id = F.when(
            is_main, n_outside_chunks + F.pmod(member_hash, "main_chunks")
        ).otherwise(F.pmod(member_hash, n_outside_chunks))
        paired_chunks = F.sequence(
            F.lit(0), F.when(is_main, n_outside_chunks).otherwise(n_chunks) - 1
        )
    else:
        chunk_id = F.pmod(member_hash, n_outside_chunks)
        paired_chunks = F.array(chunk)
    replicated = members.withColumn("chunk", chunk_id).withColumn(
        "partner", F.explode(paired_chunks)
    )
    cells = replicated.groupBy(
        "tile", F.least(chunk, "partner"), F.greatest(chunk, "partner")
    )
    return cells.agg(
        F.sort_array(F.collect_list(F.struct(*_MEMBER_COLUMNS))).alias("members")
    ).where(F.size("members") > 1)


def _find_cell_candidates(
    similarity: SimilarityConfig, partners: int | None, *members: np.ndarray
) -> list[np.ndarray]:
    node, label, size, position, can_be_smaller, chunk, bitmaps = members
    # Positional filter: in the tile of their first common shingle, two sets have no overlap before that shingle.
    remaining = size - position
    max_overlap = np.minimum(
        overlap_bounds(bitmaps, size), np.minimum.outer(remaining, remaining)
    )
    is_eligible = (
        can_be_smaller[:, None] & (size[:, None] <= size) & (label[:, None] != label)
    )
    if chunk.min() != chunk.max():
        is_eligible &= chunk[:, None] != chunk
    is_candidate = (is_eligible | is_eligible.T) & similarity.holds(
        max_overlap, size[:, None], size
    )
    has_more = partners is not None and is_candidate.sum(axis=1).max() > partners
    if has_more:
        max_jaccard = np.where(
            is_candidate, max_overlap / (size[:, None] + size - max_overlap), 0
        )
        np.put_along_axis(
            is_candidate,
            np.argsort(-max_jaccard, axis=1, kind="stable")[:, partners:],
            False,
            axis=1,
        )
    left, right = np.nonzero(np.triu(is_candidate | is_candidate.T))
    return [node[left], node[right], np.full(len(left), has_more)]


def _search_cells(
    similarity: SimilarityConfig,
    partners: int | None,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = batch["members"]
        fields = [
            field.to_numpy(zero_copy_only=False) for field in cells.values.flatten()
        ]
        cell_members = zip(
            *(segments(field, cells.offsets.to_numpy()) for field in fields)
        )
        candidates = [
            _find_cell_candidates(similarity, partners, *members)
            for members in cell_members
        ]
        yield record_batch(
            [np.concatenate(column) for column in zip(*candidates)], schema
        )


def find_candidate_pairs(
    sets: DataFrame,
    similarity: SimilarityConfig,
    labels: DataFrame | None = None,
    exhaustive: bool = True,
    partners: int | None = None,
    chunk_sets: int = SETS_PER_CHUNK,
) -> DataFrame:
    """Return node pairs (`src` < `dst`) that pass the signature filter and do not already share a label in `labels`.

    An exhaustive search has no false negatives. Otherwise only each set's few `probes` are checked, in linear time.
    If `partners` is given, each set selects at most that many candidates per cell, ranked by their Jaccard upper
    bound, and `has_more` flags pairs from cells that exceeded the limit.
    """
    postings = _build_shingle_postings(
        sets, labels, "prefix" if exhaustive else "probes"
    )
    entries = _build_tile_entries(postings)
    members = sets.select("node", "bitmap").join(
        entries.join(_find_mixed_label_tiles(entries, chunk_sets), "tile"), "node"
    )
    search = partial(
        _search_cells, similarity, partners, arrow_schema(_CANDIDATE_SCHEMA)
    )
    pairs = (
        _build_cells(members, exhaustive)
        .select("members")
        .mapInArrow(search, _CANDIDATE_SCHEMA)
    )
    pairs = stored(
        pairs.groupBy("src", "dst").agg(F.bool_or("has_more").alias("has_more"))
    )
    release_scratch_tables(postings)
    return pairs
