"""Test the license scan against a brute-force join with no candidate filtering."""

import random
import re

import pytest

from shoptrail.llm import queries
from shoptrail.llm.license_texts import PHRASES, TEMPLATES
from shoptrail.llm.licenses import find_matching_blocks, scan_licenses
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    lower_ascii,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows, plan_of, to_tuples


def tokenize(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", lower_ascii(text))


def find_all_matches(text, templates=TEMPLATES, threshold=0.8):
    tokenized_templates = [
        (label, set(tokenize(template))) for label, template in templates
    ]
    blocks = [
        set(tokenize(block)) for block in re.split(r"[.!?\n][ \t\r]*\n", text or "")
    ]
    return [
        (block_index, template_index, label, len(words & block) / len(words))
        for block_index, block in enumerate(blocks)
        for template_index, (label, words) in enumerate(tokenized_templates)
        if len(words & block) / len(words) >= threshold
    ]


def expected_license_scan(doc_id, text, *_):
    words = tokenize(text)
    template_matches = find_all_matches(text)
    phrase_matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in phrase_matches]
    labels = {label for _, label in phrase_matches}
    return (
        doc_id,
        len(words),
        len(phrase_matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted(labels)),
        ",".join(sorted(labels | {match[2] for match in template_matches})),
        max([float(bool(phrase_matches)), *(match[3] for match in template_matches)]),
    )


@pytest.mark.parametrize("threshold", [0.3, 0.7, 0.8, 1.0])
def test_candidate_filters_preserve_all_matches(spark, threshold):
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(24)]

    def sample_words(count):
        return " ".join(rng.choices(vocabulary, range(1, 25), k=count))

    templates = [(f"t{size}", sample_words(size)) for size in (3, 4, 6, 10, 10, 14, 25)]
    rows = [
        (doc_id, ".\n".join(sample_words(rng.randrange(40)) for _ in range(5)))
        for doc_id in range(60)
    ]
    expected = [
        (doc_id, *match)
        for doc_id, text in rows
        for match in find_all_matches(text, templates, threshold)
    ]
    assert len(expected) > 50
    assert_rows(
        find_matching_blocks(documents(spark, rows), templates, threshold), expected
    )


def test_scan_handles_edge_cases_and_reworded_notices(spark):
    # The first notice is wrapped and slightly reworded for the test.
    texts = [
        "Permission is hereby given, free of charge, to any person\nobtaining a copy of this "
        "software and associated\ndocumentation, to deal in it without restriction.",
        f"{generate_text(1, 20_000)}\nMIT-license; Apache\nLICENSE, cc by CC_BY mit license",
        "mıt license, MİT license, submit license, cc byé, apache licenses, mit",
        "Released under the BSD License.",
    ]
    rows = [
        *enumerate(texts),
        (3, "All rights reserved"),
        (None, texts[3]),
        *EDGE_CASE_DOCUMENTS,
    ]
    input_df = add_conflicting_columns(
        documents(spark, rows), "row", "words", "blocks", "labels", "score"
    )
    result = scan_licenses(input_df).toArrow()
    assert_rows(result, [expected_license_scan(*row) for row in rows])
    assert sorted(
        (row[0], row[2], row[6]) for row in to_tuples(result) if row[0] in range(4)
    ) == [
        (0, 0, "mit"),
        (1, 5, "apache,cc-by,mit"),
        (2, 0, ""),
        (3, 0, "all-rights-reserved"),
        (3, 0, "bsd"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(documents(spark, []), [("blank", " - ")])


def test_job_matches_brute_force_without_python_udfs(spark, sample_shop):
    result_df = queries.license_scan(spark, sample_shop)
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|NestedLoop", plan_of(result_df)
    )
    rows = read_sample_rows(sample_shop, "documents", "doc_id", "text")
    assert_rows(result_df, [expected_license_scan(*row) for row in rows])
