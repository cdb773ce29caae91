"""Find benchmark items in documents by SimHash, with built-in Spark functions only.

Items are bucketed by length. For each bucket, a window of nearly that length slides over every
document, and its 64-bit SimHash is the bitwise majority of its word hashes (Charikar, 2002).
Items are fingerprinted at every offset, so documents only need to be fingerprinted at a stride.

Fingerprints are joined using multi-index hashing (Norouzi, Punjani and Fleet, 2012). Two within
Hamming distance `radius` differ by at most `radius // 4` bits in one of their four blocks. The
index holds every such variant of an item's blocks, so all pairs within the radius are found. Each
candidate pair aligns the full item with a passage and is verified by the weighted Jaccard
similarity of their shingles.
"""

from collections import defaultdict
from itertools import combinations, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallhouse.llm.tables import prepare_corpus, join_by_size, stored
from stallhouse.operators.joins import lookup_join, union_all
from stallhouse.session import scratch_folder
from stallhouse.storage.files import TemporaryFolder

# Maps window size in words to its stride over documents. Sizes are odd to avoid majority ties.
STRIDES = {1: 1, 3: 1, 5: 2, 9: 4, 13: 5, 19: 6, 27: 7, 37: 8}

# A window must fit in this fraction of its item at any stride offset, to tolerate edited ends.
_INTACT_SHARE = 0.9
# A long item can be edited in the middle and still be similar, so it also gets a smaller window
# that fits between such edits.
_LONG_ITEM_WORDS, _BETWEEN_EDITS = 45, 13

_SHORT_WORD_BYTES = 4
_BLOCKS = 4
_BLOCK_BITS = 16


def _tokenize_words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _hash_words(words_col: str, short_bytes: int = _SHORT_WORD_BYTES) -> Column:
    """Hash each word, combining short words with the word that follows.

    Short words are the most frequent. Hashed alone, they would dominate the bitwise majority and
    make unrelated windows look similar.
    """
    next_word = (
        f"IF(octet_length(word) <= {short_bytes}, get({words_col}, place + 1), NULL)"
    )
    return F.expr(
        f"transform({words_col}, (word, place) -> xxhash64(word, {next_word}))"
    )


def _window_sizes(length: Column) -> Column:
    max_span = F.greatest(F.ceil(length * _INTACT_SHARE) - 1, F.lit(1))
    max_size = F.greatest(
        *(
            F.when(max_span >= size + stride - 1, size)
            for size, stride in STRIDES.items()
        )
    )
    return F.array_compact(
        F.array(max_size, F.when(length >= _LONG_ITEM_WORDS, _BETWEEN_EDITS))
    )


def _bitwise_majority(
    df: DataFrame, input_cols: list[str], keep_cols: list[str]
) -> DataFrame:
    """Reduce an odd number of 64-bit columns to their bitwise majority, `fingerprint`.

    All 64 bit positions are counted in parallel by layers of carry-save adders. This takes about
    five bitwise operations per input and stays within Spark codegen.
    """
    digits, aliases = {0: input_cols}, (f"sum_{n}" for n in count())
    while any(len(columns) > 1 for columns in digits.values()):
        layer, lowest_unreduced = defaultdict(dict), min(
            d for d in digits if len(digits[d]) > 1
        )
        for digit, columns in digits.items():
            columns = (
                [*columns, "0L"]
                if digit == lowest_unreduced and len(columns) == 2
                else columns
            )
            while len(columns) >= 3:
                a, b, c, *columns = columns
                layer[digit][next(aliases)] = f"{a} ^ {b} ^ {c}"
                layer[digit + 1][next(aliases)] = f"({a} & {b}) | ({c} & ({a} | {b}))"
            layer[digit].update({column: column for column in columns})
        outputs = [
            f"{sql} AS {name}"
            for exprs in layer.values()
            for name, sql in exprs.items()
        ]
        df = df.selectExpr(*keep_cols, *outputs)
        digits = {digit: list(layer[digit]) for digit in sorted(layer)}
    threshold = len(input_cols) // 2 + 1
    majority_sql = "-1L"
    for digit, (column,) in digits.items():
        majority_sql = (
            f"({column} {'&' if threshold >> digit & 1 else '|'} {majority_sql})"
        )
    return df.selectExpr(*keep_cols, f"{majority_sql} AS fingerprint")


def window_fingerprints(df: DataFrame, key: str, size: int, stride: int) -> DataFrame:
    """Return the `key`, `start` and `fingerprint` of each sliding window over the word `hashes`."""
    starts = f"explode(sequence(0, size(hashes) - {size}, {stride})) AS start"
    word_exprs = {
        f"word_{n}": f"coalesce(get(hashes, start + {n}), 0L)" for n in range(size)
    }
    windows = (
        df.filter(F.size("hashes") >= size)
        .selectExpr(key, "hashes", starts)
        .selectExpr(
            key, "start", *(f"{sql} AS {name}" for name, sql in word_exprs.items())
        )
    )
    return _bitwise_majority(windows, list(word_exprs), [key, "start"])


def _explode_blocks(windows: DataFrame) -> DataFrame:
    """Explode each window into one row per `block`, a join key packing block index and bits."""
    blocks = [
        f"shiftright(fingerprint, {n * _BLOCK_BITS}) & {2**_BLOCK_BITS - 1} | {n << _BLOCK_BITS}"
        for n in range(_BLOCKS)
    ]
    return windows.selectExpr("*", f"explode(array({', '.join(blocks)})) AS block")


def build_block_index(windows: DataFrame, radius: int) -> DataFrame:
    """Index windows by every block variant a probe may match; rename `fingerprint` to `indexed`."""
    flip_masks = [
        sum(1 << bit for bit in bits)
        for num_flips in range(radius // _BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), num_flips)
    ]
    variants = _explode_blocks(windows).withColumn("flip", F.explode(F.lit(flip_masks)))
    variants = variants.withColumn("block", F.expr("block ^ flip")).drop("flip")
    return variants.withColumnRenamed("fingerprint", "indexed")


def join_within_radius(windows: DataFrame, index: DataFrame, radius: int) -> DataFrame:
    """Join windows to the index within Hamming distance `radius`, one row per matching block."""
    candidates = join_by_size(_explode_blocks(windows), index, "block", "inner")
    distance = F.expr("bit_count(fingerprint ^ indexed)")
    return candidates.withColumn("distance", distance).filter(
        F.col("distance") <= radius
    )


def _find_candidate_alignments(
    texts: DataFrame, items: DataFrame, radius: int, scratch: TemporaryFolder
) -> DataFrame:
    """Return each (`doc_id`, `item`, `start`) alignment with a window pair within `radius`."""
    words = texts.select("doc_id", _tokenize_words().alias("words"))
    hashes = stored(
        words.select("doc_id", _hash_words("words").alias("hashes")), scratch
    )
    # The hash of an item's last word may depend on the next word in the document, so it is dropped.
    # Single-word items are matched against unigram hashes instead.
    unigram_hashes = words.select(
        "doc_id", _hash_words("words", short_bytes=0).alias("hashes")
    )
    length = F.size("item_words")
    items = items.select(
        "item",
        F.slice(_hash_words("item_words"), 1, F.greatest(length - 1, F.lit(1))).alias(
            "hashes"
        ),
        F.explode(_window_sizes(length)).alias("size"),
        (length == 1).alias("is_word"),
    )
    matches = []
    for size, is_word in items.select("size", "is_word").distinct().collect() or [
        (1, False)
    ]:
        bucket_df = items.filter(f"size = {size} AND is_word = {is_word}")
        bucket_df = window_fingerprints(bucket_df, "item", size, 1).withColumnRenamed(
            "start", "shift"
        )
        windows = window_fingerprints(
            unigram_hashes if is_word else hashes, "doc_id", size, STRIDES[size]
        )
        matches.append(
            join_within_radius(
                windows, stored(build_block_index(bucket_df, radius), scratch), radius
            )
        )
    alignments = union_all(matches).groupBy(
        "doc_id", "item", F.expr("start - shift AS start")
    )
    return stored(alignments.agg(F.min("distance").alias("distance")), scratch)


def _with_similarity(pairs: DataFrame, shingle_words: int) -> DataFrame:
    """Add the Jaccard `similarity` of `passage` and `item_words`, weighted by shingle counts."""
    size = f"least({shingle_words}, size(item_words))"

    def build_shingles(words_col: str) -> Column:
        starts = f"sequence(1, greatest(size({words_col}) - {size} + 1, 1))"
        return F.expr(
            f"transform({starts}, n -> array_join(slice({words_col}, n, {size}), ' '))"
        )

    weights = [
        f"size(filter({side}, other -> other = shingle))" for side in ("ours", "theirs")
    ]
    intersection_sql = f"""
        IF(size(array_distinct(theirs)) = size(theirs), size(array_intersect(ours, theirs)),
           aggregate(array_intersect(ours, theirs), 0,
                     (total, shingle) -> total + least({", ".join(weights)})))"""
    return (
        pairs.withColumns(
            {"ours": build_shingles("passage"), "theirs": build_shingles("item_words")}
        )
        .withColumn("common", F.expr(intersection_sql))
        .withColumn(
            "similarity", F.expr("common / (size(ours) + size(theirs) - common)")
        )
    )


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    radius: int = 7,
) -> DataFrame:
    """Return the most similar passage for each matching pair of document and benchmark item.

    The columns are `doc_id`, `item_id`, `word_start` (zero-based; ties go to the earliest passage),
    `similarity` and the Hamming `distance` of the match. Words are lower-cased runs of letters and
    digits. Exact copies of an item's words are always found; edited copies are candidates only if
    one of their windows is within `radius`. Items shorter than a shingle must match in full.

    Null texts and texts without words never match, on either side, and long texts are not
    truncated. Items are deduplicated, and an item id may be null or have several texts. Document
    ids and other columns are handled as in `tables.prepare_corpus`. The result is empty if either
    input is empty.
    """
    texts = prepare_corpus(documents)
    with scratch_folder(documents.sparkSession) as scratch:
        items = stored(
            benchmark.select("item_id", _tokenize_words().alias("item_words"))
            .filter("size(item_words) > 0")
            .distinct()
            .withColumn("item", F.xxhash64("item_id", F.array_join("item_words", " "))),
            scratch,
        )
        alignments = _find_candidate_alignments(texts, items, radius, scratch)
        lengths = items.selectExpr("item", "size(item_words) AS length")
        span = F.struct("item", "distance", "start", "length")
        spans_by_doc = join_by_size(alignments, lengths, "item").groupBy("doc_id")
        slice_sql = (
            "slice(words, greatest(p.start, 0) + 1, p.length + least(p.start, 0))"
        )
        passages_sql = f"transform(places, p -> struct(p.item, p.distance, greatest(p.start, 0), {slice_sql}))"
        passages = (
            join_by_size(texts, alignments.select("doc_id"), "doc_id", "left_semi")
            .select("doc_id", _tokenize_words().alias("words"))
            .join(spans_by_doc.agg(F.collect_list(span).alias("places")), "doc_id")
            .selectExpr(
                "doc_id",
                f"inline({passages_sql}) AS (item, distance, word_start, passage)",
            )
        )
        pairs = lookup_join(
            passages, items.select("item", "item_id", "item_words"), "item"
        )
        best_match = F.min(
            F.struct(-F.col("similarity"), "word_start", "distance", "similarity")
        )
        return stored(
            _with_similarity(pairs, shingle_words)
            .groupBy("doc_id", "item_id")
            .agg(best_match.alias("best"))
            .select(
                "doc_id",
                "item_id",
                "best.word_start",
                "best.similarity",
                "best.distance",
            )
            .filter(F.col("similarity") >= threshold)
        )
