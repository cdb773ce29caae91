"""Extract a page's article as its maximum-scoring subsequence (Pasternack and Roth, 2009).

Labelled pages are used to estimate the probability p that each token type is inside the article.
A word scores p and a tag scores ln p, so prose extends the region, tags common in articles carry a
small penalty, and tags that surround articles cost several words. One scan finds the best region.

A token's type includes its zone: whether it is inside the page's declared article element. Every
labelled page is also counted as "undeclared", to learn weights for pages without such an element.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallhouse.llm.batches import iter_chunks
from stallhouse.llm.markup import (
    FURNITURE,
    INLINE_TAGS,
    LINK_TEXT,
    TEXT,
    Token,
    tokenize_html,
)
from stallhouse.llm.tables import sanitize_text

# The score of one word or tag, keyed by token name and zone.
Weights = Mapping[tuple[str, str], float]

_OTHER_TAG = "#other"
_PROSE_TAGS = """blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 p pre""".split()
_LIST_TAGS = "a hr li ol table tbody td tfoot th thead tr ul".split()
_LAYOUT_TAGS = "article body center div form head header html main section".split()

# Prior probabilities of being inside the article, and the pseudocount used for smoothing.
_PRIORS = {
    **dict.fromkeys([*INLINE_TAGS, *_PROSE_TAGS, TEXT], 0.9),
    **dict.fromkeys([*_LIST_TAGS, LINK_TEXT], 0.4),
    **dict.fromkeys([*_LAYOUT_TAGS, FURNITURE, _OTHER_TAG], 0.02),
}
_ZONE_PRIORS = {"declared": 0.99, "elsewhere": 0.01, "undeclared": None}
_PRIOR_TOKENS = 20
_LOWEST_TAG_SCORE = -6.0


def find_max_subarray(scores: Sequence[float]) -> tuple[int, int]:
    """Return the bounds of the first maximum-sum subarray, or (0, 0) if no score is positive."""
    best_sum = 0.0
    bounds = (0, 0)
    current_sum = 0.0
    start = 0
    for i, score in enumerate(scores):
        if current_sum <= 0:
            current_sum, start = 0.0, i
        current_sum += score
        if current_sum > best_sum:
            best_sum, bounds = current_sum, (start, i + 1)
    return bounds


def _read(html: str | None) -> list[tuple[Token, str, str, int]]:
    """Parse HTML into (token, weight name, zone, word count) tuples. A tag counts as one word."""
    tokens = tokenize_html(html or "")
    if not any(token.name == TEXT and not token.text.isspace() for token in tokens):
        # All prose may be in a wrapper misclassified as boilerplate, unless an article is declared.
        if not any(token.name in ("article", "main") for token in tokens):
            tokens = tokenize_html(html or "", strict=False)
    sizes = [len(t.text.split()) if t.name in (TEXT, LINK_TEXT) else 1 for t in tokens]
    words_by_landmark = Counter()
    for token, size in zip(tokens, sizes):
        if token.landmark and token.name == TEXT and size:
            words_by_landmark[token.landmark] += size
    main_landmark = max(words_by_landmark, key=words_by_landmark.get, default=None)
    inside_zone = "declared" if main_landmark else "undeclared"
    outside_zone = "elsewhere" if main_landmark else "undeclared"
    return [
        (
            token,
            token.name if token.name in _PRIORS else _OTHER_TAG,
            inside_zone if token.landmark == main_landmark else outside_zone,
            size,
        )
        for token, size in zip(tokens, sizes)
    ]


def _count_labelled(
    counts: Counter, html: str | None, start: int | None, stop: int | None
) -> None:
    page = _read(html)
    if start is None or stop is None:
        offsets = [
            t.offset
            for t, _, zone, size in page
            if zone == "declared" and t.text and size
        ]
        if not offsets:
            return
        start, stop = offsets[0], offsets[-1] + 1
    for token, name, zone, size in page:
        for zone_key in {zone, "undeclared"}:
            counts[name, zone_key, start <= token.offset < stop] += size


def learn_weights(
    pages: DataFrame, region_cols: tuple[str, str] | None = None
) -> Weights:
    """Learn token weights from the `html` column of all labelled pages.

    `region_cols` optionally names two columns holding the article's start and stop character
    offsets. A page without offsets is labelled by its `article` or `main` element, or skipped if it
    has neither. Without labelled pages, only the priors are used. The number of weights is fixed.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for chunk in iter_chunks(batches, "html"):
            for page in zip(*chunk.to_pydict().values()):
                _count_labelled(counts, *page)
        if counts:
            columns = [*zip(*counts), list(counts.values())]
            yield pa.record_batch(
                dict(zip(["name", "zone", "is_inside", "tokens"], columns))
            )

    bounds = [F.col(name) for name in region_cols] if region_cols else [F.lit(None)] * 2
    labelled = pages.select(sanitize_text("html"), *(b.cast("bigint") for b in bounds))
    schema = "name string, zone string, is_inside boolean, tokens bigint"
    partial_counts = labelled.toDF("html", "start", "stop").mapInArrow(
        count_tokens, schema
    )
    totals = partial_counts.groupBy("name", "zone", "is_inside").sum("tokens").collect()
    counts = Counter({tuple(key): token_count for *key, token_count in totals})

    def compute_weight(name: str, zone: str) -> float:
        inside_count = counts[name, zone, True]
        outside_count = counts[name, zone, False]
        pseudocount = _PRIOR_TOKENS * (_ZONE_PRIORS[zone] or _PRIORS[name])
        prob = (inside_count + pseudocount) / (
            inside_count + outside_count + _PRIOR_TOKENS
        )
        return (
            prob
            if name in (TEXT, LINK_TEXT)
            else max(math.log(prob), _LOWEST_TAG_SCORE)
        )

    return {
        (name, zone): compute_weight(name, zone)
        for name in _PRIORS
        for zone in _ZONE_PRIORS
    }


def extract_article(html: str | None, weights: Weights) -> str:
    """Return the highest-scoring region's text, one line per block, with whitespace collapsed."""
    page = _read(html)
    start, stop = find_max_subarray(
        [size * weights[name, zone] for _, name, zone, size in page]
    )
    tokens = [token for token, *_ in page]
    # Expand the region to block boundaries so that a sentence ending in a link is not truncated.
    while 0 < start < stop and not tokens[start - 1].breaks_line:
        start -= 1
    while start < stop < len(tokens) and not tokens[stop].breaks_line:
        stop += 1
    blocks = [[]]
    for token in tokens[start:stop]:
        if token.breaks_line:
            blocks.append([])
        blocks[-1].append(token.text)
    return "\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Replace each page's `html` with its main `text`, without a shuffle.

    Boilerplate such as menus, adverts, forms and comments is removed even inside the article. A
    null page or one without words yields empty text. Malformed markup is parsed on a best-effort
    basis, and long pages are not truncated. Ties go to the first region. Each input row produces
    one output row, including duplicates. Other columns pass through unchanged, including nulls,
    except that an existing `text` column is dropped.
    """
    pages = pages.drop("text").withColumn("html", sanitize_text("html"))
    html_index = pages.columns.index("html")

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "html"):
            texts = [
                extract_article(html, weights) for html in chunk["html"].to_pylist()
            ]
            yield chunk.set_column(html_index, "text", pa.array(texts, pa.string()))

    return pages.mapInArrow(
        extract_partition, pages.withColumnRenamed("html", "text").schema
    )
