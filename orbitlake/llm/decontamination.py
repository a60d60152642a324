"""Detect benchmark contamination in training documents, including reordered passages.

Documents and benchmark items are joined on *seeds*, which are token n-gram hashes. A pair is a
candidate if its seeds could meet the coverage threshold. Candidates are then verified with greedy
string tiling.

A benchmark within the size limit is broadcast, so the corpus is scanned once and never shuffled.
Larger benchmarks fall back to a shuffle join, with the same result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    inline,
    md5,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from orbitlake.llm import arrays
from orbitlake.llm.sharing import broadcast_with_code
from orbitlake.llm.skew import with_group_aggregates
from orbitlake.llm.texts import Words, iter_chunk_slices, make_text_udf, sanitize_text
from orbitlake.llm.tiling import Tile, greedy_tiles
from orbitlake.sources.scratch import materialise

_TILE_TYPE = pa.struct(dict.fromkeys(Tile._fields, pa.int64()))
_TILING_TYPE = pa.struct({"coverage": pa.float64(), "tiles": pa.list_(_TILE_TYPE)})
_LEAK_TYPE = pa.struct([pa.field("item_id", pa.int64()), *_TILING_TYPE])
_TILING_FIELDS = (
    "coverage double, tiles array<struct<item_start long, start long, length long>>"
)
_LEAKS_SCHEMA = f"array<struct<item_id long, {_TILING_FIELDS}>>"
_FILTER_BITS = 22


@dataclass(frozen=True)
class ContaminationSettings:
    """Thresholds for contamination detection.

    An item has leaked if tiles of at least `min_tile` tokens cover `min_coverage` of it.

    Seeds that occur more than `template_count` times in the benchmark are treated as template
    text. They generate no candidates, unless they alone could cover `min_coverage` of their item.
    """

    min_tile: int = 5
    min_coverage: float = 0.5
    template_count: int = 16
    max_broadcast_tokens: int = 2_000_000

    def __post_init__(self) -> None:
        if self.min_tile < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "a tile needs a token, and the coverage must be above 0 and at most 1"
            )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
    output_col: str = "leaks",
) -> DataFrame:
    """Add each document's leaked benchmark items as `output_col`, replacing it if it exists.

    Each leak has the `item_id`, its `coverage`, and its `tiles` in token positions. Tokens are
    lowercased runs of letters and digits. The coverage threshold is inclusive.

    Null or empty texts have no leaks, and long texts are not truncated. Rows are evaluated
    independently, so duplicate rows and other columns, including nulls, pass through unchanged.
    Items that are null or shorter than `min_tile` never match, identical items are deduplicated,
    and null item ids are preserved. An empty benchmark produces no leaks, and empty input returns
    no rows.
    """
    with_leaks = _attach_leaks(documents, benchmark, settings)
    passthrough_cols = [
        col("row")[name].alias(name) for name in documents.drop(output_col).columns
    ]
    return with_leaks.select(*passthrough_cols, col("leaks").alias(output_col))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a leak, preserving all columns."""
    return (
        _attach_leaks(documents, benchmark, settings)
        .filter("size(leaks) = 0")
        .select("row.*")
    )


def _attach_leaks(
    documents: DataFrame, benchmark: DataFrame, settings: ContaminationSettings
) -> DataFrame:
    corpus = documents.select(struct("*").alias("row"), sanitize_text().alias("text"))
    items = materialise(_build_item_seeds(benchmark, settings))
    if (
        items.agg(F.sum(size("tokens"))).first()[0] or 0
    ) <= settings.max_broadcast_tokens:
        index = broadcast_with_code(
            documents.sparkSession, _SeedIndex(items.toArrow(), settings)
        )
        leaks = make_text_udf(lambda texts: index.value.leaks(texts), _LEAKS_SCHEMA)(
            "text"
        )
        return corpus.select("row", sort_array(leaks).alias("leaks"))

    corpus = corpus.withColumn("digest", unhex(md5("text")))
    matches = _find_leaks_by_join(
        corpus.select("digest", "text").distinct(), items, settings
    )
    leaks = coalesce("leaks", array().cast(_LEAKS_SCHEMA))
    return corpus.join(materialise(matches), "digest", "left").select(
        "row", leaks.alias("leaks")
    )


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", " ")
    )
    return words.hashes(), words.offsets


def _ngram_hashes(**widths: int) -> Column:
    """Hash the token n-grams of `text`, returning a struct with one field per n-gram width."""

    def hash_ngrams(texts: pa.Array) -> pa.Array:
        (tokens, offsets), fields = _tokens(texts), {}
        for name, width in widths.items():
            starts, _ = arrays.window_starts(offsets, width)
            hashes = arrays.window_hashes(tokens, width)[starts]
            fields[name] = arrays.to_list_array(
                hashes.view(np.int64), np.searchsorted(starts, offsets)
            )
        return arrays.to_struct_array(**fields)

    return make_text_udf(
        hash_ngrams, ", ".join(f"{name} array<long>" for name in widths)
    )("text")


def _count_covered_tokens(positions: Column, width: int) -> Column:
    """Count the tokens covered by the seeds that start at `positions`."""
    spans = transform(
        positions, lambda position: sequence(position, position + width - 1)
    )
    return size(array_distinct(flatten(spans)))


def _build_item_seeds(
    benchmark: DataFrame, settings: ContaminationSettings
) -> DataFrame:
    """Compute each item's `tokens`, `probes` and `credit`.

    Probes are the seeds used to generate candidates. Credit is the number of tokens covered by the
    template seeds that were excluded from the probes.
    """
    texts = benchmark.select(col("item_id").cast("long"), sanitize_text()).toDF(
        "item_id", "text"
    )
    hashed = texts.distinct().withColumn(
        "hashes", _ngram_hashes(tokens=1, seeds=settings.min_tile)
    )
    item_key = xxhash64("item_id", "text").alias("item")
    items = materialise(hashed.select(item_key, "item_id", "hashes.*"))
    seeds = items.select("item", posexplode("seeds").alias("position", "seed"))
    is_template = count("*") > settings.template_count
    flagged_seeds = with_group_aggregates(seeds, "seed", "item", template=is_template)
    seeds_by_item = flagged_seeds.groupBy("item").agg(
        sort_array(collect_list(struct("position", "seed", "template"))).alias(
            "probes"
        ),
        collect_list(when(col("template"), col("position"))).alias(
            "template_positions"
        ),
    )
    num_template_tokens = _count_covered_tokens(
        col("template_positions"), settings.min_tile
    )
    can_skip_template = num_template_tokens / size("tokens") < settings.min_coverage
    non_template_seeds = F.filter("probes", lambda probe: ~probe["template"])
    return items.join(seeds_by_item, "item").select(
        "item",
        "item_id",
        "tokens",
        when(can_skip_template, non_template_seeds)
        .otherwise(col("probes"))
        .alias("probes"),
        when(can_skip_template, num_template_tokens).otherwise(0).alias("credit"),
    )


def _compute_tiling(
    item: np.ndarray, document: np.ndarray, min_tile: int
) -> tuple[float, list[Tile]]:
    tiles = greedy_tiles(item.view(np.uint64), document, min_tile)
    return sum(tile.length for tile in tiles) / len(item), tiles


class _SeedIndex:
    """A sorted index of a small benchmark's probes, with a bitmap prefilter."""

    def __init__(self, items: pa.Table, settings: ContaminationSettings):
        self._settings = settings
        self._ids = items["item_id"].to_pylist()
        self._tokens = items["tokens"].combine_chunks()
        self._lengths = self._tokens.value_lengths().to_numpy()
        self._credits = items["credit"].to_numpy()
        probe_lists = items["probes"].combine_chunks()
        seeds = probe_lists.flatten().field("seed").to_numpy().view(np.uint64)
        self._items = probe_lists.value_parent_indices().to_numpy()
        self._positions = probe_lists.flatten().field("position").to_numpy()
        self._by_seed = np.argsort(seeds)
        self._seeds = seeds[self._by_seed]
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[seeds >> 64 - _FILTER_BITS] = True

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the leaked benchmark items for each text."""
        tokens, offsets = _tokens(texts)
        leaks_by_row: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row, item in zip(*self._candidates(tokens, offsets)):
            document_tokens = tokens[offsets[row] : offsets[row + 1]]
            item_tokens = self._tokens[item].values.to_numpy()
            coverage, tiles = _compute_tiling(
                item_tokens, document_tokens, self._settings.min_tile
            )
            if coverage >= self._settings.min_coverage:
                leaks_by_row[row].append((self._ids[item], coverage, tiles))
        return pa.array(leaks_by_row, pa.list_(_LEAK_TYPE))

    def _candidates(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and item indices whose shared seeds could meet the coverage threshold."""
        width = self._settings.min_tile
        num_seeds = max(len(self._seeds), 1)
        starts, rows = arrays.window_starts(offsets, width)
        seeds = arrays.window_hashes(tokens, width)[starts]
        prefiltered = np.flatnonzero(
            self._filter[(seeds >> 64 - _FILTER_BITS).view(np.int64)]
        )
        probes, hits = arrays.join_sorted(self._seeds, seeds[prefiltered])
        pair_keys = np.unique(
            rows[prefiltered[hits]] * num_seeds + self._by_seed[probes]
        )
        rows, probes = np.divmod(pair_keys, num_seeds)

        items = self._items[probes]
        run_starts, sizes = arrays.runs(rows, items)
        increments = np.minimum(np.diff(self._positions[probes], prepend=0), width)
        increments[run_starts] = width
        rows, items = rows[run_starts], items[run_starts]
        max_covered = (
            arrays.row_sums(increments, arrays.lengths_to_offsets(sizes))
            + self._credits[items]
        )
        is_candidate = max_covered / self._lengths[items] >= self._settings.min_coverage
        return rows[is_candidate], items[is_candidate]


def _find_leaks_by_join(
    texts: DataFrame, items: DataFrame, settings: ContaminationSettings
) -> DataFrame:
    """Find leaks with a shuffle join, returning one row per contaminated text, keyed by digest."""

    @arrow_udf(f"struct<{_TILING_FIELDS}>")
    def tiling_udf(item_tokens: pa.Array, documents: pa.Array) -> pa.Array:
        tilings = []
        for chunk in iter_chunk_slices(documents):
            tokens, offsets = _tokens(documents[chunk])
            for item, document in zip(
                item_tokens[chunk], np.split(tokens, offsets[1:-1])
            ):
                tilings.append(
                    _compute_tiling(item.values.to_numpy(), document, settings.min_tile)
                )
        return pa.array(tilings, _TILING_TYPE)

    seed = explode(array_distinct(_ngram_hashes(seeds=settings.min_tile)["seeds"]))
    seeds = texts.select("digest", seed.alias("seed"))
    probes = items.select(
        "item", "credit", size("tokens").alias("length"), inline("probes")
    )
    max_covered = _count_covered_tokens(col("positions"), settings.min_tile) + col(
        "credit"
    )
    return (
        seeds.join(probes, "seed")
        .groupBy("digest", "item", "credit", "length")
        .agg(collect_list("position").alias("positions"))
        .filter(max_covered / col("length") >= settings.min_coverage)
        .join(items.select("item", "item_id", "tokens"), "item")
        .join(texts, "digest")
        .select("digest", "item_id", inline(array(tiling_udf("tokens", "text"))))
        .filter(col("coverage") >= settings.min_coverage)
        .groupBy("digest")
        .agg(
            sort_array(collect_list(struct("item_id", "coverage", "tiles"))).alias(
                "leaks"
            )
        )
    )
