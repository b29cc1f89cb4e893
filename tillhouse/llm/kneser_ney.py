"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), counted in Spark and stored in sorted arrays.

Text is normalized to lowercase letters, with each run of other characters collapsed to one space. An n-gram is packed
into an integer with 16 bits per symbol and the last symbol lowest, so a mask gives its suffix and a shift its context.

N-grams are never pruned. Models that are too large to broadcast stay in a table, and each block of texts is joined
to only the weights that it needs.
"""

import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillhouse.llm.arrays import (
    code_points,
    find_sorted,
    lengths_to_offsets,
    splitmix64,
)
from tillhouse.llm.tasks import (
    Columns,
    map_batches,
    map_shards,
    slice_by_bytes,
    sanitize_text,
)
from tillhouse.operators.frames import (
    get_shuffle_partitions,
    create_small_dataframe,
    union_all,
)
from tillhouse.scratch import stage

ORDER = 4

_STORED_ARRAYS = "array<struct<hashes binary, values binary>>"
_SYMBOL_BITS = 16
_START, _SPACE, _FIRST_LETTER = 0, 1, 2
# A lone surrogate never appears in valid text, so it is a safe start-of-text marker.
_START_MARK = "\ud800"
_BLOCK_BYTES = 2 << 20
_BLOCKS_PER_TASK = 8


@dataclass(frozen=True)
class HashArray:
    """A map from n-grams to numbers, stored as parallel arrays of sorted hashes and their values."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray, values: np.ndarray, default: float) -> Self:
        """Build a map that returns ``default`` for unknown n-grams."""
        hashes = splitmix64(grams)
        order = np.argsort(hashes)
        return cls(hashes[order], np.append(values[order], default).astype(np.float32))

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Look up values by n-gram hash."""
        return self.values[find_sorted(self.hashes, hashes)]


@dataclass(frozen=True)
class CharacterModel:
    """One language's model. At each order, ``P(gram) = discounted(gram) + leftover(context) * P(suffix)``."""

    discounted: list[HashArray]
    leftover: list[HashArray]


@dataclass(frozen=True)
class ModelTable:
    """The models for ``groups``, stored as rows of ``group``, ``size``, ``is_context``, ``gram`` and ``weight``.

    ``weight`` is the discounted probability for an n-gram, and the backoff weight for a context.
    """

    weights: DataFrame
    groups: range

    def __getitem__(self, part: slice) -> Self:
        groups = self.groups[part]
        return type(self)(self.weights.filter(col("group").isin(*groups)), groups)

    def with_computed(
        self,
        docs: DataFrame,
        compute: Callable[[list[CharacterModel], pa.Array], Columns],
        schema: str,
    ) -> DataFrame:
        """Add the columns that ``compute`` derives from the models and full texts, replacing any of the same name.

        ``compute`` receives partial models, which match the full models on every n-gram in those texts.
        """
        groups = self.groups

        def compute_block(block: pa.Table) -> Iterator[Columns]:
            weights = block.select(
                ["group", "size", "is_context", "gram", "weight"]
            ).drop_null()
            models = [
                _build_partial_model(weights.filter(pc.field("group") == group))
                for group in groups
            ]
            row_ids, texts = (
                block[name].drop_null().combine_chunks() for name in ("row", "text")
            )
            for part in slice_by_bytes(texts):
                yield row_ids[part], *compute(models, texts[part])

        docs_with_id = stage(
            docs.select(
                monotonically_increasing_id().alias("row"), struct("*").alias("doc")
            )
        )
        texts = docs_with_id.select("row", sanitize_text("doc.text").alias("text"))
        (total_bytes,) = texts.agg(
            F.sum(octet_length("text").cast("long") + ORDER)
        ).first()
        n_blocks = math.ceil((total_bytes or 1) / _BLOCK_BYTES)
        n_partitions = min(
            n_blocks,
            max(
                n_blocks // _BLOCKS_PER_TASK, get_shuffle_partitions(docs.sparkSession)
            ),
        )
        texts = texts.withColumn(
            "shard", pmod(xxhash64("row"), lit(n_blocks)).cast("int")
        )
        # Join keys are deduplicated per block to limit skew: even a frequent n-gram costs only one lookup per block.
        join_keys = map_shards(
            texts,
            n_partitions,
            _weight_lookup_keys,
            "shard int, size int, is_context boolean, gram long",
        )
        block_weights = join_keys.join(self.weights, ["size", "is_context", "gram"])
        computed = map_shards(
            union_all([texts, block_weights]),
            n_partitions,
            compute_block,
            f"row long, {schema}",
        )
        new_cols = computed.columns[1:]
        passthrough_cols = (
            col("doc")[name].alias(name) for name in docs.drop(*new_cols).columns
        )
        return docs_with_id.join(computed, "row").select(*passthrough_cols, *new_cols)


Models = list[CharacterModel] | ModelTable


def probabilities(models: list[CharacterModel], grams: np.ndarray) -> np.ndarray:
    """Return the probability of each n-gram's last symbol given its context, under each model."""
    interpolated = np.full((len(models), len(grams)), 2.0**-_SYMBOL_BITS)
    for level in range(ORDER):
        suffixes = grams & np.uint64((1 << _SYMBOL_BITS * (level + 1)) - 1)
        hashes, suffix_idx = np.unique(splitmix64(suffixes), return_inverse=True)
        context_hashes, context_idx = np.unique(
            splitmix64(suffixes >> _SYMBOL_BITS), return_inverse=True
        )
        for row, model in zip(interpolated, models):
            row *= model.leftover[level].get(context_hashes)[context_idx]
            row += model.discounted[level].get(hashes)[suffix_idx]
    return interpolated


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol, and per-text offsets. A text without letters has no n-grams."""
    padded = [f"{_START_MARK * (ORDER - 1)}{text} " for text in texts.to_pylist()]
    symbols = _symbol_table().take(code_points("".join(padded)))
    symbols = symbols[(symbols != _SPACE) | (np.roll(symbols, 1) >= _FIRST_LETTER)]
    reversed_symbols = symbols[::-1].copy()
    grams = np.ndarray(
        (len(symbols) - ORDER + 1,),
        "<u8",
        reversed_symbols,
        strides=reversed_symbols.strides,
    )[::-1]
    starts = np.flatnonzero(symbols == _START)[:: ORDER - 1]
    return grams[symbols[ORDER - 1 :] != _START], lengths_to_offsets(
        np.diff(starts, append=len(symbols)) - (ORDER - 1)
    )


def count_ngrams(docs: DataFrame, group: Column) -> DataFrame:
    """Return the ``count`` of every ``gram`` in the full texts of each integer ``group``."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for group_id in pc.unique(batch["group"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["group"], group_id))
                partial_counts = [
                    pc.value_counts(ngrams(texts[part])[0])
                    for part in slice_by_bytes(texts)
                ]
                table = pa.Table.from_struct_array(pa.concat_arrays(partial_counts))
                totals = table.group_by("values", use_threads=False).aggregate(
                    [("counts", "sum")]
                )
                grams = totals["values"].to_numpy().view(np.int64)
                yield np.full(len(grams), group_id), grams, totals[
                    "counts_sum"
                ].to_numpy()

    texts = docs.select(group.alias("group"), sanitize_text().alias("text"))
    counts = map_batches(texts, count_batches, "group int, gram long, count long")
    return counts.groupBy("group", "gram").agg(F.sum("count").alias("count"))


def fit_models(counts: DataFrame, n_groups: int, max_ngrams: int) -> Models:
    """Fit one model per zero-based ``group`` from its n-gram counts.

    All n-grams are retained. Returns a list if the models have at most ``max_ngrams`` in total, or else a table.
    """
    suffix_pairs = (
        struct(
            lit(size).alias("size"),
            _ngram_suffix(size).alias("gram"),
            _ngram_suffix(size + 1).alias("longer"),
        )
        for size in range(1, ORDER)
    )
    # Lower-order n-grams use continuation counts: the number of distinct preceding symbols.
    continuations = (
        counts.select("group", inline(array(*suffix_pairs)))
        .distinct()
        .groupBy("group", "size", "gram")
    )
    levels = continuations.count().unionByName(counts.withColumn("size", lit(ORDER)))
    # Each window partition is bounded by the alphabet size.
    context_window = Window.partitionBy(
        "group", "size", shiftrightunsigned("gram", _SYMBOL_BITS)
    )
    levels = stage(levels.withColumn("total", F.sum("count").over(context_window)))

    discounts, total_ngrams = _estimate_discounts(levels)
    discounted = levels.join(broadcast(discounts), ["group", "size"])
    discounted = discounted.selectExpr(
        "group", "size", "gram", "(count - discount) / total AS discounted"
    )
    if total_ngrams > max_ngrams:
        return ModelTable(_compute_weights(discounted), range(n_groups))
    table = discounted.toArrow()
    return [
        _build_model(table.filter(pc.field("group") == group))
        for group in range(n_groups)
    ]


def models_as_table(spark: SparkSession, models: Models) -> DataFrame:
    """Serialize models with their index as ``group``: weights for a table, or little-endian hash arrays for a list."""
    if isinstance(models, ModelTable):
        return models.weights.withColumn("group", col("group") - models.groups.start)

    def serialize(levels: list[HashArray]) -> list[tuple[bytes, bytes]]:
        return [
            (level.hashes.astype("<u8").tobytes(), level.values.astype("<f4").tobytes())
            for level in levels
        ]

    rows = (
        (group, serialize(model.discounted), serialize(model.leftover))
        for group, model in enumerate(models)
    )
    return create_small_dataframe(
        spark,
        rows,
        f"group int, discounted {_STORED_ARRAYS}, leftover {_STORED_ARRAYS}",
    )


def models_of_table(table: DataFrame, n_groups: int) -> Models:
    """Deserialize models from the output of ``models_as_table``."""
    if "weight" in table.columns:
        return ModelTable(table, range(n_groups))

    def deserialize(levels: list[tuple[bytes, bytes]]) -> list[HashArray]:
        return [
            HashArray(np.frombuffer(hashes, "<u8"), np.frombuffer(values, "<f4"))
            for hashes, values in levels
        ]

    rows = sorted(table.collect(), key=lambda row: row.group)
    return [
        CharacterModel(deserialize(row.discounted), deserialize(row.leftover))
        for row in rows
    ]


def _ngram_suffix(size: int) -> Column:
    return (
        col("gram")
        if size == ORDER
        else col("gram").bitwiseAND((1 << _SYMBOL_BITS * size) - 1)
    )


def _estimate_discounts(levels: DataFrame) -> tuple[DataFrame, int]:
    """Return each level's discount, estimated from the n-grams seen once and twice, and the total number of n-grams."""
    n1, n2 = (count_if(col("count") == frequency) + 1 for frequency in (1, 2))
    rows = (
        levels.groupBy("group", "size")
        .agg(n1 / (n1 + 2 * n2), count("*").alias("grams"))
        .collect()
    )
    discounts = create_small_dataframe(
        levels.sparkSession,
        [row[:3] for row in rows],
        "group int, size int, discount double",
    )
    return discounts, sum(row.grams for row in rows)


def _compute_weights(discounted: DataFrame) -> DataFrame:
    grams = discounted.selectExpr(
        "group", "size", "false AS is_context", "gram", "discounted AS weight"
    )
    contexts = grams.withColumns(
        {"is_context": lit(True), "gram": shiftrightunsigned("gram", _SYMBOL_BITS)}
    )
    backoffs = contexts.groupBy("group", "size", "is_context", "gram").agg(
        (1 - F.sum("weight")).alias("weight")
    )
    return grams.unionByName(backoffs).withColumn("weight", col("weight").cast("float"))


def _weight_lookup_keys(block: pa.Table) -> Iterator[Columns]:
    """Yield the shard id and join key of every distinct n-gram and context that the block's texts need."""
    shard, (grams, _) = block["shard"][0].as_py(), ngrams(
        block["text"].combine_chunks()
    )
    for size in range(ORDER, 0, -1):
        grams = pc.unique(grams & np.uint64((1 << _SYMBOL_BITS * size) - 1)).to_numpy()
        for is_context, keys in (
            (False, grams),
            (True, pc.unique(grams >> _SYMBOL_BITS).to_numpy()),
        ):
            yield *(
                np.full(len(keys), value) for value in (shard, size, is_context)
            ), keys.view(np.int64)


def _build_partial_model(weights: pa.Table) -> CharacterModel:
    sizes, context_flags, grams, values = (
        weights[name].to_numpy() for name in ("size", "is_context", "gram", "weight")
    )

    def build_levels(is_context: bool, default: float) -> list[HashArray]:
        masks = (
            (sizes == size) & (context_flags == is_context)
            for size in range(1, ORDER + 1)
        )
        return [
            HashArray.of(grams[mask].view(np.uint64), values[mask], default)
            for mask in masks
        ]

    return CharacterModel(build_levels(False, default=0), build_levels(True, default=1))


def _build_model(table: pa.Table) -> CharacterModel:
    model = CharacterModel([], [])
    for size in range(1, ORDER + 1):
        level = table.filter(pc.field("size") == size).sort_by("gram")
        grams = level["gram"].to_numpy().view(np.uint64)
        discounted = level["discounted"].to_numpy()
        contexts, context_idx = np.unique(grams >> _SYMBOL_BITS, return_inverse=True)
        model.discounted.append(HashArray.of(grams, discounted, default=0))
        model.leftover.append(
            HashArray.of(contexts, 1 - np.bincount(context_idx, discounted), default=1)
        )
    return model


@cache
def _symbol_table() -> np.ndarray:
    """Build the lookup table from code point to symbol. The rare letters beyond 16 bits collide with others."""
    table = np.full(sys.maxunicode + 1, _SPACE, "<u2")
    letters = np.flatnonzero(
        np.strings.isalpha(np.arange(len(table), dtype="<u4").view("U1"))
    )
    lower = np.array([ord(chr(letter).lower()[0]) for letter in letters.tolist()])
    table[letters] = _FIRST_LETTER + lower % ((1 << _SYMBOL_BITS) - _FIRST_LETTER)
    table[ord(_START_MARK)] = _START
    return table
