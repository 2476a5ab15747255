"""Detect license notices with an exact set-similarity join between text blocks and templates.

A block matches a template if it contains at least a `threshold` fraction of the template's distinct
words. The join follows PPJoin (Xiao et al., 2008). Words are ranked by block frequency across the
corpus, rarest first, and three lossless filters prune candidates before the exact overlap check:

- *length*: the block must contain at least as many template words as a match requires;
- *prefix*: it must contain one of the template's rarest words, as the rest are too few to match;
- *position*: it must have enough words left from that word onward to reach the required overlap.

Only the DataFrame API is used. Texts are read once and never shuffled; only the templates, which
the caller passes as a list, are broadcast.
"""

import math
import re
import string
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from shoptrail.llm.frames import with_columns_evaluated_once, doc_id, text_or_empty
from shoptrail.llm.license_texts import PHRASES, TEMPLATES
from shoptrail.sources.scratch import materialize

# In lowercased text, a word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A block ends at a blank line or where a sentence ends a line, so wrapped notices are not split.
BLOCK_END_PATTERN = r"[.!?\n][ \t\r]*\n"

Templates = Sequence[tuple[str, str]]


def find_matching_blocks(
    documents: DataFrame, templates: Templates = TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """Find every (block, template) pair whose containment is at least `threshold`.

    Returns `doc_id`, `block` (zero-based), `template` (index into `templates`), `label` and
    `containment`. Input edge cases are handled as in `scan_licenses`.
    """
    matches = _join_templates(
        _preprocess_texts(documents, templates, {}), templates, threshold
    )
    return matches.select("doc_id", "block", "template", "label", "containment")


def scan_licenses(
    documents: DataFrame,
    templates: Templates = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Label each row of `documents` with the licenses that its text names or quotes.

    Returns `doc_id` and `n_words`; the number of phrase matches (`n_base`), their first and last
    positions (`first_word`, `last_word`) and their `base_labels`; `labels`, which also includes the
    labels of matched templates; and `score`, the highest containment, where a phrase counts as 1.

    Texts are never truncated. Rows with no match, including null or empty texts, get null
    positions, empty labels and a score of 0. Rows with null or duplicate ids each get their own
    result. Other columns are ignored, and empty input produces empty output.
    """
    texts = _preprocess_texts(documents, templates, phrases)
    template_matches = (
        _join_templates(texts, templates, threshold)
        .groupBy("row")
        .agg(
            collect_set("label").alias("quoted"),
            F.max("containment").alias("containment"),
        )
    )
    phrase_matches = col("places")

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return texts.join(template_matches, "row", "left").select(
        "doc_id",
        "n_words",
        size(phrase_matches).cast("long").alias("n_base"),
        array_min(phrase_matches.start).alias("first_word"),
        array_max(phrase_matches.start).alias("last_word"),
        format_labels(phrase_matches.label).alias("base_labels"),
        format_labels(concat(phrase_matches.label, coalesce("quoted", array()))).alias(
            "labels"
        ),
        greatest("containment", (size(phrase_matches) > 0).cast("double")).alias(
            "score"
        ),
    )


def _tokenize(text: str) -> list[str]:
    lowered = text.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(WORD_PATTERN, lowered)
    if not words:
        raise ValueError(f"no words to look for in {text!r}")
    return words


def _build_vocabulary(templates: Templates) -> list[str]:
    return sorted({word for _, text in templates for word in _tokenize(text)})


def _preprocess_texts(
    documents: DataFrame, templates: Templates, phrases: Mapping[str, str]
) -> DataFrame:
    """Materialize each row's phrase matches (`places`) and `blocks`, filtered to template words."""
    lowered = translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase)
    blocks = transform(
        split(lowered, BLOCK_END_PATTERN),
        lambda block: regexp_extract_all(block, lit(WORD_PATTERN), 0),
    )
    vocabulary = _build_vocabulary(templates)

    def extract_template_words(block: Column) -> Column:
        return array_distinct(F.filter(block, lambda word: word.isin(vocabulary)))

    texts = (
        documents.select(doc_id(), blocks.alias("blocks"))
        .withColumn("words", flatten("blocks"))
        .select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            size("words").cast("long").alias("n_words"),
            _find_phrase_positions(col("words"), phrases).alias("places"),
            transform("blocks", extract_template_words).alias("blocks"),
        )
    )
    return materialize(texts, "license_blocks")


def _find_phrase_positions(words: Column, phrases: Mapping[str, str]) -> Column:
    def find_matches(phrase: list[str], label: str) -> Column:
        def match_at(word: Column, start: Column) -> Column:
            is_match = (word == phrase[0]) & (
                F.slice(words, start + 1, len(phrase)) == lit(phrase)
            )
            return when(
                is_match, struct(start.alias("start"), lit(label).alias("label"))
            )

        matches = array_compact(transform(words, match_at))
        return when(array_contains(words, phrase[0]), matches).otherwise(array())

    empty_matches = array().cast("array<struct<start:long,label:string>>")
    return concat(
        empty_matches,
        *(find_matches(_tokenize(text), label) for text, label in phrases.items()),
    )


def _join_templates(
    texts: DataFrame, templates: Templates, threshold: float
) -> DataFrame:
    if not templates or not 0 < threshold <= 1:
        raise ValueError("the join needs a template, and a threshold in (0, 1]")
    blocks = texts.select("row", "doc_id", posexplode("blocks").alias("block", "words"))
    ranks = _rank_words_by_frequency(blocks, _build_vocabulary(templates))

    entries = []
    for template_id, (label, text) in enumerate(templates):
        template_tokens = sorted({ranks[word] for word in _tokenize(text)})
        required_overlap = math.ceil(Fraction(str(threshold)) * len(template_tokens))
        prefix = template_tokens[: len(template_tokens) - required_overlap + 1]
        entries += [
            (token, template_id, label, template_tokens, required_overlap)
            for token in prefix
        ]
    # Build the table from literals; one created from Python rows would need a Python worker.
    columns = ("token", "template", "label", "wanted", "needed")
    fields = [
        lit(list(values)).alias(name) for name, values in zip(columns, zip(*entries))
    ]
    prefix_index = texts.sparkSession.range(0, 1, 1, 1).select(
        inline(arrays_zip(*fields))
    )

    min_overlap = min(required_overlap for *_, required_overlap in entries)
    rank_map = map_from_arrays(lit(list(ranks)), lit(list(ranks.values())))
    ranked_blocks = with_columns_evaluated_once(
        blocks.filter(size("words") >= min_overlap),
        tokens=sort_array(transform("words", lambda word: rank_map[word])),
    )
    block_prefix = F.slice("tokens", 1, size("tokens") - min_overlap + 1)
    overlap = array_intersect("tokens", "wanted")
    return (
        ranked_blocks.select("*", posexplode(block_prefix).alias("position", "token"))
        .join(broadcast(prefix_index), "token")
        .filter(size("tokens") - col("position") >= col("needed"))
        # Emit each pair only at its rarest shared word, so no deduplication is needed.
        .filter((size(overlap) >= col("needed")) & (array_min(overlap) == col("token")))
        .withColumn("containment", size(overlap) / size("wanted"))
    )


def _rank_words_by_frequency(
    blocks: DataFrame, vocabulary: list[str]
) -> dict[str, int]:
    """Rank template words by block frequency, rarest first. Collects one row per word."""
    counts = dict(
        blocks.select(explode("words").alias("word")).groupBy("word").count().collect()
    )
    sorted_words = sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))
    return {word: rank for rank, word in enumerate(sorted_words)}
