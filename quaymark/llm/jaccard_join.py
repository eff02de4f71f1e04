"""Cluster near-duplicate documents with an exact Jaccard self-join over word n-gram sets, using prefix trees.

1. A prefilter on each set's lowest hashes prunes documents that provably have no match.
2. Identical texts are deduplicated into one set, and n-grams are ordered by the number of sets that contain them.
3. Similar sets must share one of their rarest n-grams. Sets sharing such an n-gram are assigned to the block of the
   one with the smallest node id, so each set belongs to a few blocks rather than one per n-gram.
4. Each task builds and traverses a prefix tree for its block. An oversized block is first joined within random chunks
   (``pieces``), and then the sets outside its largest component are joined against the whole block.

No step introduces false negatives. Clustering never enumerates all pairs: tasks return only the edges needed to
connect their components.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    monotonically_increasing_id,
    row_number,
    sha2,
    size,
    unhex,
)

from quaymark.llm import occurrences
from quaymark.llm.documents import (
    DOC_KEY_COLUMNS,
    PassthroughColumns,
    build_doc_key,
    limit_arrow_batches,
    stored,
    text_or_empty,
)
from quaymark.llm.shingles import Shingles
from quaymark.operators.frames import summarise
from quaymark.operators.graphs import connected_components
from quaymark.operators.joins import lookup_join
from quaymark.operators.skew import estimate_size_bytes
from quaymark.sources.scratch import Scratch

# Fixed per-set overhead in a task, measured in n-grams. It bounds the number of tiny sets in one prefix tree.
_SET_OVERHEAD = 256

_EDGE_SCHEMA = "source bigint, target bigint"


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, A to Z are lowercased, and n-grams are compared by a 64-bit hash. A text shorter
    than one shingle yields a single n-gram of all its words. Null or blank text yields none and never matches. Texts
    are never truncated, and other columns pass through unless an output column has the same name.

    ``piece_shingles`` is the number of n-grams per chunk of a block; it doesn't affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    piece_shingles: int = 2**19

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle has at least one word, and the threshold is above 0 and at most 1"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Add ``n_shingles`` and ``component_id``, the smallest id in the row's connected component.

        All rows are preserved, including duplicates, and empty input yields empty output. Rows that share an id are
        matched independently by text. Rows with null ids match as usual, but ``component_id`` is null only if the
        component has no non-null id.
        """
        passthrough = PassthroughColumns(
            docs, **build_doc_key(), doc_id="doc_id", text=text_or_empty()
        )
        df = passthrough.rows.withColumn(
            "n_shingles", arrow_udf(self._shingles.sizes, "int")("text").cast("bigint")
        )
        df = lookup_join(df, self._groups(passthrough.rows), DOC_KEY_COLUMNS, "left")
        return passthrough.result(
            df, n_shingles="n_shingles", component_id="coalesce(leader.doc_id, doc_id)"
        )

    def keep_one_of_each(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to one row per component, keeping the smallest id and breaking ties by the smallest text hash.

        Among rows with the same id and text, an arbitrary one is kept.
        """
        passthrough = PassthroughColumns(
            docs, **build_doc_key(), doc_id="doc_id", text=text_or_empty()
        )
        duplicates = self._groups(passthrough.rows).filter(
            "doc != leader.doc OR variant != leader.variant"
        )
        distinct_docs = passthrough.rows.drop("doc_id", "text").dropDuplicates(
            DOC_KEY_COLUMNS
        )
        return passthrough.result(
            lookup_join(
                distinct_docs,
                duplicates.select(*DOC_KEY_COLUMNS),
                DOC_KEY_COLUMNS,
                "left_anti",
            )
        )

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return matching pairs as ``doc_id``, ``other_id`` and ``similarity``.

        Each distinct text is represented by its first document. Exact duplicates are paired only with that document,
        and duplicate rows count once. The output grows quadratically with the size of a near-duplicate cluster, so
        prefer ``components`` when cluster membership is enough.
        """
        scratch = Scratch(docs.sparkSession)
        candidates, sets = self._sets(
            PassthroughColumns(
                docs, **build_doc_key(), doc_id="doc_id", text=text_or_empty()
            ).rows,
            scratch,
        )
        chunk = "pmod(xxhash64(node), pieces)"
        grid = f"transform(sequence(0, pieces - 1), other -> least({chunk}, other) * pieces + greatest({chunk}, other))"
        tiles = self._blocks(sets, scratch).selectExpr(
            "block", "node", "node AS label", f"explode({grid}) AS tile"
        )
        edges = _apply_per_tile(
            tiles,
            sets,
            self._shingles.pairs,
            f"{_EDGE_SCHEMA}, overlap bigint",
            scratch,
        ).distinct()
        for side, other_side in (("source", "target"), ("target", "source")):
            node_attrs = sets.selectExpr(
                f"node AS {side}",
                f"first AS {side}_first",
                f"size(shingles) AS {side}_size",
            )
            edges = lookup_join(edges, node_attrs, side, row_id=other_side)
        near_duplicates = edges.selectExpr(
            "least(source_first, target_first).doc_id AS doc_id",
            "greatest(source_first, target_first).doc_id AS other_id",
            "overlap / (source_size + target_size - overlap) AS similarity",
        )
        exact_duplicates = lookup_join(
            candidates, sets.select("digest", "first"), "digest", row_id="doc"
        ).filter("doc != first.doc")
        return near_duplicates.union(
            exact_duplicates.selectExpr("first.doc_id", "doc_id", "1D")
        )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def _shingles(self) -> Shingles:
        return Shingles(self.shingle_words, self._ratio)

    def _groups(self, docs: DataFrame) -> DataFrame:
        """Return the component representative (``leader``) for each document that may have a match."""
        with Scratch(docs.sparkSession) as scratch:
            candidates, sets = self._sets(docs, scratch)
            components = self._connected(sets, scratch)
            leaders = stored(
                summarise(components, ["label"], leader="min(first)"), scratch
            )
            leader_by_digest = stored(
                lookup_join(components, leaders, "label", row_id="node").select(
                    "digest", "leader"
                ),
                scratch,
            )
            members = lookup_join(candidates, leader_by_digest, "digest", row_id="doc")
            return stored(
                members.select(*DOC_KEY_COLUMNS, "leader"), Scratch(docs.sparkSession)
            )

    def _sets(self, docs: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
        """Return the candidate documents with their ``digest``, and a ``node`` id and shingle set per distinct text."""
        limit_arrow_batches(docs)
        docs = docs.select(*DOC_KEY_COLUMNS, "doc_id", "text")
        candidates = lookup_join(
            docs, stored(self._screened(docs), scratch), DOC_KEY_COLUMNS, "left_semi"
        )
        candidates = stored(
            candidates.withColumn("digest", unhex(sha2("text", 256))), scratch
        )
        texts = summarise(
            candidates,
            ["digest"],
            first="min(struct(doc, variant, doc_id))",
            text="first(text)",
        )
        sets = texts.withColumn(
            "shingles", arrow_udf(self._shingles.sets, "array<bigint>")("text")
        )
        nodes = sets.drop("text").withColumn("node", monotonically_increasing_id())
        return candidates.drop("text").distinct(), stored(nodes, scratch)

    def _screened(self, docs: DataFrame) -> DataFrame:
        prefix_hashes = occurrences.extract_occurrences(
            docs.drop("doc_id"), self._shingles.leading, "needed int"
        )
        shared_counts = (
            occurrences.filter_repeated_keys(prefix_hashes)
            .groupBy(*DOC_KEY_COLUMNS, "needed")
            .count()
        )
        return shared_counts.filter("count >= needed").select(*DOC_KEY_COLUMNS)

    def _blocks(self, sets: DataFrame, scratch: Scratch) -> DataFrame:
        """Assign each ``node`` to blocks so that any two similar sets share one. ``pieces`` is the block's chunk count.

        Uses prefix filtering: a pair's rarest shared n-gram precedes all its other shared n-grams, so it must fall
        within a prefix of both sets, and within a shorter prefix of the smaller set.
        """
        ngrams = sets.select(
            "node", size("shingles").cast("bigint").alias("size"), "shingles"
        )
        ngrams = ngrams.select("node", "size", explode("shingles").alias("gram"))
        doc_freqs = stored(
            summarise(ngrams, ["gram"], holders="count(*)").filter("holders > 1"),
            scratch,
        )
        freq_window = Window.partitionBy("node").orderBy(desc("holders"), desc("gram"))
        # In memory, the document frequency table is about as large as the sets themselves.
        with_freqs = lookup_join(
            ngrams,
            doc_freqs,
            "gram",
            row_id="node",
            parent_bytes=estimate_size_bytes(sets),
        )
        ranked = with_freqs.withColumn("reach", row_number().over(freq_window))

        def in_prefix(min_overlap: Fraction) -> str:
            return (
                f"reach * {min_overlap.denominator}L >= size * {min_overlap.numerator}L"
            )

        short_prefix_expr = (
            f"{in_prefix(2 * self._ratio / (1 + self._ratio))} AS if_smaller"
        )
        prefixes = stored(
            ranked.filter(in_prefix(self._ratio)).selectExpr(
                "node", "size", "gram", short_prefix_expr
            ),
            scratch,
        )
        ngram_blocks = summarise(
            prefixes,
            ["gram"],
            block="min(node)",
            joins="count(*) > 1 AND bool_or(if_smaller)",
        )
        members = lookup_join(
            prefixes,
            stored(ngram_blocks.filter("joins"), scratch),
            "gram",
            row_id="node",
        )
        load_expr = (
            f"least((size + {_SET_OVERHEAD}) / {self.piece_shingles}, 1) AS load"
        )
        members = stored(
            members.selectExpr("block", "node", load_expr).distinct(), scratch
        )
        chunk_counts = stored(
            summarise(members, ["block"], pieces="ceil(sum(load))"), scratch
        )
        return lookup_join(members, chunk_counts, "block", row_id="node")

    def _connected(self, sets: DataFrame, scratch: Scratch) -> DataFrame:
        """Return ``sets`` with a connected component ``label`` added and the shingles dropped."""
        members = self._blocks(sets, scratch)
        # Two independent hash partitionings overlap, so a large near-duplicate cluster is connected in linear time.
        tile_exprs = ", ".join(
            f"pmod(xxhash64(block, node, {salt}), pieces)" for salt in range(2)
        )
        tiles = members.selectExpr(
            "block",
            "node",
            "node AS label",
            f"explode(array_distinct(array({tile_exprs}))) AS tile",
        )
        components = self._merged(
            sets.drop("shingles").withColumn("label", col("node")), tiles, sets, scratch
        )
        oversized = members.filter("pieces > 1")
        if oversized.isEmpty():
            return components
        labelled = stored(
            oversized.join(components.select("node", "label"), "node"), scratch
        )
        return self._merged(
            components, _build_remaining_tiles(labelled, scratch), sets, scratch
        )

    def _merged(
        self, components: DataFrame, tiles: DataFrame, sets: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Merge the labels of ``components`` that are connected by an edge within ``tiles``."""
        edges = _apply_per_tile(
            tiles, sets, self._shingles.links, _EDGE_SCHEMA, scratch
        )
        label_mapping = stored(
            connected_components(edges, scratch).withColumnRenamed("node", "label"),
            scratch,
        )
        joined = lookup_join(components, label_mapping, "label", "left", row_id="node")
        return stored(
            joined.withColumn("label", coalesce("component", "label")).drop(
                "component"
            ),
            scratch,
        )


def _apply_per_tile(
    tiles: DataFrame,
    sets: DataFrame,
    join_fn: Callable[[pa.Table], pa.Table],
    schema: str,
    scratch: Scratch,
) -> DataFrame:
    tiled_sets = lookup_join(
        sets.select("node", "shingles"), stored(tiles, scratch), "node"
    ).drop("node")
    return stored(
        tiled_sets.groupBy("block", "tile").applyInArrow(
            lambda tile: join_fn(tile), schema
        ),
        scratch,
    )


def _build_remaining_tiles(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Build tiles that compare each set outside its block's largest component with every set in the block.

    The tiles form a grid, with the sets outside that component as rows and all sets as columns.
    """
    component_loads = summarise(members, ["block", "label"], load="sum(load)")
    largest = summarise(
        component_loads,
        ["block"],
        core="max_by(label, load)",
        strips="ceil(sum(load) - max(load))",
    )
    members = lookup_join(
        members, stored(largest.filter("strips > 0"), scratch), "block", row_id="node"
    )
    column_tiles = "transform(sequence(0, strips - 1), strip -> strip * pieces + pmod(xxhash64(node), pieces))"
    row_tiles = "transform(sequence(0, pieces - 1), piece -> pmod(xxhash64(node, block), strips) * pieces + piece)"
    tile_expr = f"explode(if(label = core, {column_tiles}, array_union({column_tiles}, {row_tiles}))) AS tile"
    return members.selectExpr("block", "node", "label", tile_expr)
