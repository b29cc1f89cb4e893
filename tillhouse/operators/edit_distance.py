"""A similarity self-join that finds all pairs of texts within edit distance 2, without comparing other pairs.

Two such texts have the form ``prefix x infix y suffix``, with the same prefix, infix and suffix, where each ``x``
and ``y`` is at most one character. They therefore share the signature (prefix, infix, suffix). Any texts that share
a signature are a true match, so a frequent signature means a large result, never wasted work.

A text has signatures for every pair of positions, but few are needed. The prefix can be assumed to end at a branch
point, where another text with the same prefix continues differently, and likewise the suffix from the other end.
At a branch point, at most one of the two texts follows the majority branch. Every other branch at least halves the
number of texts sharing the prefix, so a text diverges from the majority at few of its branch points, however many
it has. Signatures are generated only where it diverges at the prefix or the suffix. If a text follows the majority
at both, then its match diverges at both, and finds it by generating its own variants with the majority characters.

Spark estimates an exploded table to be as small as its input, and the staged branch points compress very well. The
joins therefore use explicit strategy hints, or else hundreds of rows per text would be collected for a broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    arrays_overlap,
    col,
    collect_list,
    collect_set,
    concat,
    encode,
    explode,
    greatest,
    isnotnull,
    least,
    left,
    lit,
    monotonically_increasing_id,
    posexplode,
    reverse,
    right,
    sequence,
    stack,
    struct,
    substring,
    when,
    xxhash64,
)

from tillhouse.operators.cooccurrence import both_ways, with_both_ends
from tillhouse.operators.frames import spread
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import stage

# A position in a text is keyed by its offset and this many preceding characters. That keeps the work linear in
# the length of the text, and can add a spurious branch point but never miss one.
_CONTEXT_LENGTH = 64

# An infix of at least this many characters gets a signature only after a prefix where two branches reconverge.
_LONG_INFIX_LENGTH = 5

# The possible lengths of x and y.
_TRIM_OFFSETS = ((0, 0), (0, 1), (1, 0), (1, 1))


def find_similar_pairs(texts: DataFrame) -> DataFrame:
    """Return all pairs ``text_a < text_b`` with an edit ``distance`` of 1 or 2.

    ``texts`` has a column ``text`` of distinct, non-null values. Its other columns are passed through for both texts,
    with the same ``_a`` and ``_b`` suffixes.
    """
    branched = with_branch_points(texts)
    signatures = build_signatures(branched)
    signature_matches = signatures.toDF("a", "signature").join(
        signatures.toDF("b", "signature").hint("merge"), "signature"
    )
    text_hashes = branched.select(
        col("id").alias("b"),
        xxhash64(_encode_fixed_width(col("text"))).alias("signature"),
    )
    variant_hashes = _majority_variant_hashes(branched).toDF("a", "signature")
    variant_matches = lookup_join(
        variant_hashes, text_hashes.hint("shuffle_hash"), ["signature"], "inner"
    )
    id_pairs = (
        signature_matches.select("a", "b")
        .union(both_ways(variant_matches.select("a", "b")))
        .filter("a != b")
        .distinct()
    )
    divergences = branched.withColumns(
        {
            name: _filter_divergent_branches(name)["length"]
            for name in ("heads", "tails")
        }
    )
    pairs = with_both_ends(id_pairs, divergences.hint("merge")).filter(
        col("text_a") < col("text_b")
    )
    verified_pairs = _with_distance(pairs).filter(isnotnull("distance"))
    return verified_pairs.select(
        *(f"{name}_{side}" for side in "ab" for name in texts.columns), "distance"
    )


def with_branch_points(texts: DataFrame) -> DataFrame:
    """Add an ``id``, and the prefixes (``heads``) and suffixes (``tails``) beyond which another text differs.

    Each has its ``length``, the majority next character (``usual``), and whether this text diverges from it
    (``turns``). ``rejoining`` lists the lengths of the prefixes after which a text on another branch soon matches again.
    """
    texts_with_ids = stage(
        spread(texts).withColumn("id", monotonically_increasing_id())
    )
    length = col("length")
    encodings = array(
        _encode_fixed_width(col("text")), _encode_fixed_width(reverse("text"))
    )
    positions = (
        texts_with_ids.select(
            "id",
            F.length("text").alias("size"),
            posexplode(encodings).alias("backwards", "characters"),
        )
        .withColumn("length", explode(sequence(lit(0), "size")))
        .select(
            "id",
            "backwards",
            "length",
            xxhash64(
                "backwards",
                length,
                _slice_characters(greatest(length - _CONTEXT_LENGTH, lit(0)), length),
            ).alias("place"),
            _slice_characters(length, length + 1).alias("next"),
        )
    )
    is_branch_point = F.min(xxhash64("next")) != F.max(xxhash64("next"))
    branch_points = stage(
        positions.groupBy("place")
        .agg(is_branch_point.alias("is_fork"))
        .filter("is_fork")
    )
    branch_positions = stage(lookup_join(positions, branch_points, ["place"], "semi"))
    branch_counts = branch_positions.groupBy("place", "next").count()
    majority_branches = branch_counts.groupBy("place").agg(
        F.max(struct("count", "next"))["next"].alias("usual")
    )
    branch_point = struct(
        "length", "usual", (col("next") != col("usual")).alias("turns")
    )
    per_text = (
        lookup_join(branch_positions, majority_branches.hint("shuffle_hash"), ["place"])
        .groupBy("id")
        .agg(
            collect_list(when(col("backwards") == 0, branch_point)).alias("heads"),
            collect_list(when(col("backwards") == 1, branch_point)).alias("tails"),
        )
    )
    branched = stage(spread(texts_with_ids.join(per_text.hint("merge"), "id")))
    return stage(
        spread(
            branched.join(
                _find_reconverging_branches(branched).hint("merge"), "id", "left"
            )
        )
    )


def build_signatures(branched: DataFrame) -> DataFrame:
    """Return the ``id`` and each signature of every text, given the output of ``with_branch_points``."""
    prefixes = _explode_prefixes(branched, col("heads"))
    infixes = _extract_infixes(
        prefixes, when(col("head.turns"), col("tails")).otherwise(col("turning_tails"))
    )
    two_gap_signatures = infixes.select(
        "id", xxhash64("head_hash", "middle", "tail_hash")
    )
    # When texts differ only by deletions, as in AB and AAB, there may be no branch point where the suffix begins.
    one_gap_signatures = prefixes.withColumn("gap", explode(lit([0, 1, 2]))).select(
        "id",
        xxhash64(
            "head_hash", _slice_characters(col("head.length") + col("gap"), col("size"))
        ),
    )
    return two_gap_signatures.union(one_gap_signatures)


def _majority_variant_hashes(branched: DataFrame) -> DataFrame:
    """Return the ``id`` and a hash of each variant of a text that diverges at both a prefix and a suffix.

    A variant has either the majority character or no character at each of the two branch points.
    """
    variant = concat(
        _slice_characters(lit(0), col("head.length")),
        "first",
        "middle",
        "last",
        _slice_characters(col("tail_start"), col("size")),
    )
    return (
        _extract_infixes(
            _explode_prefixes(branched, _filter_divergent_branches("heads")),
            col("turning_tails"),
        )
        .withColumn("first", explode(array(lit(b""), "head.usual")))
        .withColumn("last", explode(array(lit(b""), "tail.usual")))
        .select("id", xxhash64(variant))
    )


def _find_reconverging_branches(branched: DataFrame) -> DataFrame:
    """Return, for each ``id``, the lengths of the prefixes after which another branch reconverges with the text.

    Two texts that share a long infix differ just after their prefix, then match on the start of the infix.
    """
    length = col("head.length")
    start = length + col("x")
    ngram_hash = xxhash64(
        "head_hash", _slice_characters(start, start + _LONG_INFIX_LENGTH)
    )
    ngrams = (
        _explode_prefixes(branched, col("heads"))
        .withColumn("x", explode(lit([0, 1])))
        .select(
            "id",
            length,
            ngram_hash.alias("opening"),
            xxhash64(_slice_characters(length, length + 1)).alias("next"),
        )
    )
    shared_ngrams = stage(
        ngrams.groupBy("opening")
        .agg((F.min("next") != F.max("next")).alias("rejoins"))
        .filter("rejoins")
    )
    return (
        lookup_join(ngrams, shared_ngrams, ["opening"], "semi")
        .groupBy("id")
        .agg(collect_set("length").alias("rejoining"))
    )


def _filter_divergent_branches(column: str) -> Column:
    return F.filter(column, lambda branch_point: branch_point["turns"])


def _explode_prefixes(branched: DataFrame, prefixes: Column) -> DataFrame:
    derived = {
        "size": F.length("text"),
        "characters": _encode_fixed_width(col("text")),
        "turning_tails": _filter_divergent_branches("tails"),
    }
    exploded = branched.withColumns(derived).withColumn("head", explode(prefixes))
    return exploded.withColumn(
        "head_hash", xxhash64(_slice_characters(lit(0), col("head.length")))
    )


def _extract_infixes(prefixes: DataFrame, suffixes: Column) -> DataFrame:
    """Extract the infixes between each prefix and each suffix, trimming at most one character on either side."""
    size = col("size")
    suffix_start = col("tail_start")
    infix_start = col("head.length") + col("x")
    infix_end = suffix_start - col("y")
    return (
        prefixes.withColumn("rejoins", array_contains("rejoining", col("head.length")))
        .withColumn("tail", explode(suffixes))
        .withColumn("tail_start", size - col("tail.length"))
        .withColumn("tail_hash", xxhash64(_slice_characters(suffix_start, size)))
        .withColumn("x", explode(lit([0, 1])))
        .withColumn("y", explode(lit([0, 1])))
        .filter(
            (infix_start <= infix_end)
            & (col("rejoins") | (infix_end - infix_start < _LONG_INFIX_LENGTH))
        )
        .withColumn("middle", _slice_characters(infix_start, infix_end))
    )


def _with_distance(pairs: DataFrame) -> DataFrame:
    """Add the exact ``distance``, or null if it is above 2, which only a hash collision can cause.

    Spark's ``levenshtein`` takes quadratic time even with a threshold. This instead strips the common prefix and
    suffix, which end where one text diverges. The remainders must be the same infix with at most one character on
    either side.
    """
    a, b, prefix_length, suffix_length = map(col, ("text_a", "text_b", "head", "tail"))
    prefix_lengths = concat("heads_a", "heads_b")
    suffix_lengths = concat("tails_a", "tails_b")
    common_prefix_length = array_max(
        F.filter(prefix_lengths, lambda length: left(a, length) == left(b, length))
    )
    common_suffix_length = array_max(
        F.filter(suffix_lengths, lambda length: right(a, length) == right(b, length))
    )
    infixes = (
        array(
            *(
                substring(
                    text,
                    prefix_length + x + 1,
                    F.length(text) - prefix_length - suffix_length - x - y,
                )
                for x, y in _TRIM_OFFSETS
            )
        )
        for text in (a, b)
    )
    max_remaining_length = greatest(F.length(a), F.length(b)) - least(
        prefix_length + suffix_length, F.length(a), F.length(b)
    )
    distance = when(max_remaining_length <= 2, max_remaining_length).when(
        arrays_overlap(*infixes), 2
    )
    # A generator evaluates both lengths once; as plain columns they would be inlined into the downstream filter.
    pairs_with_lengths = pairs.select(
        "*",
        stack(lit(1), common_prefix_length, common_suffix_length).alias("head", "tail"),
    )
    return pairs_with_lengths.withColumn("distance", distance)


def _encode_fixed_width(text: Column) -> Column:
    """Encode text with four bytes per character, so that it can be sliced without scanning from the start."""
    return encode(text, "UTF-32")


def _slice_characters(start: Column, end: Column) -> Column:
    return substring("characters", start * 4 + 1, (end - start) * 4)
