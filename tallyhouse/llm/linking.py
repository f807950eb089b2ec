"""Cluster similar texts from their MinHash sketches without enumerating the pairs in each LSH bucket.

1. Deduplicate texts by shingle set, so exact duplicates add no further work.
2. Pick the most central member of each multi-member bucket as its anchor. Buckets with the same anchor form one
   candidate group, so a text is shuffled once per group instead of once per band.
3. Split candidate groups into bounded blocks, replicating the anchor to each. A task compares a block's members, first
   by signature and then on their full shingle sets, and returns at most one link per member.
4. Handle the cross-block pairs of large groups. Regroup their members by rarest shingles (prefix filtering, which loses
   no similar pair), then compare the members outside each new group's largest component against the whole group.
5. Compute the connected components of the links.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import (
    chunk_texts,
    to_list_array,
    apply_text_udf,
    row_key,
    stored,
)
from tallyhouse.llm.minhash import SIGNATURE_TYPE, LshBanding
from tallyhouse.llm.spans import extract_span_texts
from tallyhouse.llm.stars import star_components
from tallyhouse.llm.words import (
    Sets,
    counts_to_offsets,
    concat_ranges,
    segment_sums,
    split_on_whitespace,
)
from tallyhouse.operators.joins import filter_by_keys, lookup_join

# A block holds about this many texts, or fewer if they are longer than this many shingles each.
TEXTS_PER_BLOCK = 200
_SHINGLES_PER_TEXT = 2500


def span_location(start: Column, end: Column) -> Column:
    """Build the ``place`` struct locating a span in the document keyed by ``row``. It sorts by ``doc_id`` first."""
    return struct("row", start.alias("start"), end.alias("end")).alias("place")


def assign_cluster_representatives(
    spans: DataFrame,
    documents: DataFrame,
    banding: LshBanding,
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Add a ``first`` column with the smallest ``place`` in each span's cluster, which may be its own.

    Each row of ``spans`` is a span of one of ``documents``, with its ``place`` and the columns of
    :meth:`LshBanding.sketch`. ``spans`` is read twice, so it should be materialised. A span without shingles or without
    a ``doc_id`` is never linked.
    """
    is_linkable = (col("size") > 0) & col("place.row.doc_id").isNotNull()
    first_span = F.min(struct("place", "size", "signature")).alias("unit")
    sets = (
        spans.filter(is_linkable)
        .groupBy("digest")
        .agg(first_span)
        .select("digest", "unit.*")
    )
    sets = stored(sets.withColumn("id", monotonically_increasing_id()), "sets")

    members = stored(_build_candidate_groups(sets, banding), "neighbourhoods")
    texts = stored(
        _fetch_texts(filter_by_keys(sets, members, ["id"]), documents), "texts"
    )
    components = star_components(
        _link_similar_pairs(members, texts, banding, block_texts)
    ).toDF("id", "component")

    clustered = sets.join(components, "id").select("digest", "place", "component")
    representatives = clustered.groupBy("component").agg(F.min("place").alias("first"))
    linked = lookup_join(clustered, representatives, "component", "inner").select(
        "digest", "first"
    )
    first_by_digest = sets.join(linked, "digest", "left").select(
        "digest", coalesce("first", "place").alias("first")
    )
    assigned = lookup_join(spans, first_by_digest, "digest")
    return assigned.withColumn(
        "first", when(is_linkable, col("first")).otherwise(col("place"))
    )


def _build_candidate_groups(sets: DataFrame, banding: LshBanding) -> DataFrame:
    """Return rows of ``anchor``, ``id`` and ``size``. Any two sets that share a bucket also share an anchor."""
    bands = sets.withColumn("band", explode(lit(list(range(banding.bands)))))
    entries = bands.select(
        "id", "size", banding.bucket(col("signature"), col("band")).alias("bucket")
    )
    shared_buckets = entries.groupBy("bucket").count().filter("count > 1")
    collisions = stored(
        lookup_join(entries, shared_buckets, "bucket", "inner"), "collisions"
    )

    # The original of a group of near-duplicates has the most bucket collisions and is similar to the most members.
    collision_counts = collisions.groupBy("id").agg(F.sum("count").alias("meetings"))
    most_central = F.max(struct("meetings", "id"))["id"].alias("anchor")
    anchors = (
        collisions.join(collision_counts, "id").groupBy("bucket").agg(most_central)
    )
    return (
        lookup_join(collisions, anchors, "bucket", "inner")
        .select("anchor", "id", "size")
        .distinct()
    )


def _fetch_texts(sets: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the ``id``, ``signature`` and ``text`` of each row of ``sets``."""
    spans = collect_list(struct("id", "signature", "place.start", "place.end")).alias(
        "part"
    )
    spans_by_row = sets.groupBy(col("place.row").alias("row")).agg(spans)
    source_docs = filter_by_keys(
        documents.select("doc_id", "text"), sets.select("place.row.doc_id"), ["doc_id"]
    )
    joined = lookup_join(
        source_docs.select(row_key().alias("row"), "text"), spans_by_row, "row", "inner"
    )
    texts = joined.withColumn("text", extract_span_texts("text", "part")).select(
        inline(arrays_zip("part", "text"))
    )
    return texts.select("part.id", "part.signature", "text").distinct()


def _link_similar_pairs(
    members: DataFrame, texts: DataFrame, banding: LshBanding, block_texts: int
) -> DataFrame:
    """Return (``id``, ``leader``) links with the same connectivity as the similar pairs in each candidate group."""
    load = least(ceil(col("size") / _SHINGLES_PER_TEXT), lit(block_texts))
    is_anchor = col("id") == col("anchor")

    def hash_salt(count_col: str) -> Column:
        return array(pmod(xxhash64("id"), col(count_col)))

    def all_salts(count_col: str) -> Column:
        return sequence(lit(0), col(count_col) - 1)

    def assign_tiles(
        df: DataFrame, blocks: Column, batches: Column, probe: bool, target: bool
    ) -> DataFrame:
        df = df.withColumn("block", explode(blocks)).withColumn(
            "batch", explode(batches)
        )
        tile = xxhash64("anchor", "block", "batch").alias("tile")
        roles = lit(probe).alias("probe"), lit(target).alias("target")
        return df.select("id", tile, "anchor", "size", "blocks", *roles, "leader")

    def link_within_tiles(tiles: DataFrame) -> DataFrame:
        ordered = lookup_join(tiles, texts, "id", "inner").repartition("tile")
        ordered = ordered.sortWithinPartitions("tile", "probe", ~is_anchor, "id")
        return ordered.mapInArrow(partial(_compare_tiles, banding), tiles.schema)

    group_sizes = members.groupBy("anchor").agg(
        ceil(F.sum(load) / block_texts).alias("blocks")
    )
    members = lookup_join(members, group_sizes, "anchor", "inner").withColumn(
        "leader", col("id")
    )
    blocks = when(is_anchor, all_salts("blocks")).otherwise(hash_salt("blocks"))
    links = stored(
        link_within_tiles(
            assign_tiles(members, blocks, lit([0]), probe=True, target=True)
        ),
        "links",
    )

    multi_block_links = links.filter("blocks > 1")
    if not multi_block_links.filter("leader != anchor").isEmpty():
        members = stored(
            _regroup_by_prefix_filter(multi_block_links, texts, banding), "regrouped"
        )
        component_loads = members.groupBy("anchor", "leader").agg(
            F.sum(load).alias("load")
        )
        group_sizes = component_loads.groupBy("anchor").agg(
            F.max(struct("load", "leader"))["leader"].alias("bulk"),
            ceil(F.sum("load") / block_texts).alias("blocks"),
            ceil((F.sum("load") - F.max("load")) / block_texts).alias("batches"),
        )
        members = lookup_join(members, group_sizes, "anchor", "inner")
        probes = assign_tiles(
            members.filter("leader != bulk"),
            all_salts("blocks"),
            hash_salt("batches"),
            probe=True,
            target=False,
        )
        targets = assign_tiles(
            members, hash_salt("blocks"), all_salts("batches"), probe=False, target=True
        )
        links = links.union(link_within_tiles(probes.union(targets)))
    return links.select("id", "leader")


def _regroup_by_prefix_filter(
    links: DataFrame, texts: DataFrame, banding: LshBanding
) -> DataFrame:
    """Return new groups (``anchor``, ``id``, ``size``, ``leader``) covering every similar pair with different leaders.

    This is prefix filtering. With shingles ordered from rare to common, the overlap of two sets cannot exceed either
    set's suffix length at their first shared shingle. A text is therefore indexed only under the few shingles whose
    suffix is long enough to reach the threshold.
    """

    def to_shingles(chunk: pa.Array) -> pa.Array:
        sets = split_on_whitespace(chunk).shingles(banding.shingle_words).distinct()
        return to_list_array(sets.offsets, pa.array(sets.hashes.view(np.int64)))

    # Prefer the leader that anchors the largest candidate group, as it is the one most other texts will share.
    best_leader = F.max(struct(col("leader") == col("anchor"), "blocks", "leader"))[
        "leader"
    ]
    members = (
        links.groupBy("id", "size").agg(best_leader.alias("leader")).join(texts, "id")
    )
    postings = members.select(
        "id",
        "size",
        "leader",
        explode(apply_text_udf(to_shingles, "array<bigint>")).alias("shingle"),
    )
    counts = postings.groupBy("shingle").agg(
        count("*").alias("users"), F.min("size").alias("smallest")
    )
    suffix_length = (
        row_number()
        .over(Window.partitionBy("id").orderBy(desc("users"), "shingle"))
        .cast("bigint")
    )
    postings = lookup_join(
        postings, counts.filter("users > 1"), "shingle", "inner"
    ).withColumn("left", suffix_length)

    min_union_size = col("size") + greatest("smallest", "left") - col("left")
    prefixes = postings.filter(100 * col("left") >= banding.percent * min_union_size)
    prefixes = stored(prefixes.select("shingle", "id", "size", "leader"), "prefixes")
    has_multiple_leaders = (F.min("leader") != F.max("leader")).alias("is_open")
    anchors = (
        prefixes.groupBy("shingle")
        .agg(F.min("id").alias("anchor"), has_multiple_leaders)
        .filter("is_open")
    )
    return (
        lookup_join(prefixes, anchors, "shingle", "inner")
        .select("anchor", "id", "size", "leader")
        .distinct()
    )


def _compare_tiles(
    banding: LshBanding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign a common ``leader`` to the members of a tile that are similar or already share one."""
    for tiles in _rebatch_by_tile(batches):
        leaders = tiles["leader"].take(_find_component_roots(tiles, banding))
        yield tiles.drop_columns(["leader", "signature", "text"]).append_column(
            "leader", leaders
        )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``tile`` so that no tile is split across batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        tile_ids = rows["tile"].to_numpy()
        last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
        if last_tile_start:
            yield rows[:last_tile_start]
        pending = [rows[last_tile_start:]]
    yield from pending


def _find_component_roots(tiles: pa.RecordBatch, banding: LshBanding) -> np.ndarray:
    """Return, for each row, the first connected row in its tile. Probes are compared against earlier targets."""
    index = _ShingleSetIndex(tiles["text"], banding)
    signatures = np.frombuffer(
        b"".join(tiles["signature"].to_pylist()), SIGNATURE_TYPE
    ).reshape(len(tiles), -1)
    tile, leader, probe, target = (
        np.asarray(tiles[name]) for name in ("tile", "leader", "probe", "target")
    )
    min_agreement = banding.min_agreement
    band_shape = (-1, banding.bands, banding.rows)

    roots = np.empty(len(tiles), dtype=np.int64)
    for start, end in pairwise(
        [0, *(np.flatnonzero(tile[1:] != tile[:-1]) + 1), len(tiles)]
    ):
        root_by_leader = {}
        roots[start:end] = [
            root_by_leader.setdefault(value, row)
            for row, value in enumerate(leader[start:end], start)
        ]
        for row in start + np.flatnonzero(probe[start:end]):
            candidates = start + np.flatnonzero(
                target[start:row] & (roots[start:row] != roots[row])
            )
            if not len(candidates):
                continue
            agreement = signatures[candidates] == signatures[row]
            is_close = agreement.sum(axis=1, dtype=np.int32) >= min_agreement
            candidates = candidates[is_close][
                agreement[is_close].reshape(band_shape).all(axis=2).any(axis=1)
            ]
            if len(candidates):
                merged_roots = np.append(
                    roots[candidates[index.similar(row, candidates)]], roots[row]
                )
                roots[start:end][
                    np.isin(roots[start:end], merged_roots)
                ] = merged_roots.min()
    return roots


class _ShingleSetIndex:
    """Full shingle sets of a batch of texts, dictionary-encoded for vectorised one-to-many comparison."""

    def __init__(self, texts: pa.Array, banding: LshBanding):
        parts = [
            split_on_whitespace(chunk).shingles(banding.shingle_words).distinct()
            for chunk in chunk_texts(texts)
        ]
        encoded = pa.array(
            np.concatenate([part.hashes for part in parts])
        ).dictionary_encode()
        self.sizes = np.concatenate([part.sizes for part in parts])
        self.sets = Sets(encoded.indices.to_numpy(), counts_to_offsets(self.sizes))
        self.marked = np.zeros(len(encoded.dictionary), dtype=bool)
        self.percent = banding.percent

    def similar(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the ``candidates`` whose Jaccard similarity with ``probe`` meets the threshold."""
        sizes = self.sizes[candidates]
        self.marked[self.sets.of(probe)] = True
        hits = self.marked[
            self.sets.hashes[concat_ranges(self.sets.offsets[candidates], sizes)]
        ]
        self.marked[self.sets.of(probe)] = False
        intersection_sizes = segment_sums(hits, counts_to_offsets(sizes))
        return 100 * intersection_sizes >= self.percent * (
            self.sizes[probe] + sizes - intersection_sizes
        )
