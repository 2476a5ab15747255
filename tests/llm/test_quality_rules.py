"""Test quality metrics against brute force and check the cutoffs' false rejection rate bound."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from shoptrail.llm import frames, quality_rules, queries
from shoptrail.llm.quality_rules import (
    MEASURES,
    binomial_cdf,
    calibrate_and_evaluate,
    calibrate_cutoffs,
    evaluate_documents,
    filter_by_rules,
)
from shoptrail.session import overridden
from tests.llm.support import (
    LABEL_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_sample_rows,
    table,
    add_conflicting_columns,
)
from tests.support import assert_rows, to_multiset, plan_of, to_tuples

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def expected_quality_metrics(doc_id, text, *_):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = list(filter(WORD_PATTERN.search, text.split("\n")))
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def generate_noisy_text(seed, noise_rate):
    """Generate synthetic noisy text, appending "##" to each word with probability `noise_rate`."""
    rng = random.Random(seed)
    return " ".join(
        word + "##" * (rng.random() < noise_rate)
        for word in generate_text(seed).split()
    )


def random_code_ratio(seed):
    return random.Random(seed).uniform(0, 0.8)


@pytest.fixture(scope="module")
def labelled_corpus(spark):
    """Return documents and quality labels for four language strata.

    Symbols indicate low quality in `en` and the null stratum but are normal in `code`.
    The `rare` stratum is too small to calibrate.
    """
    rows, labels = [], []
    for lang, count in (("en", 400), (None, 400), ("code", 400), ("rare", 20)):
        for i in range(count):
            doc_id, is_good = len(rows), i % 5 > 0
            noise_rate = (
                1
                if not is_good
                else random_code_ratio(doc_id) if lang == "code" else 0.02
            )
            rows.append((doc_id, generate_noisy_text(doc_id, noise_rate), lang))
            labels.append((doc_id, int(is_good)))
    labels += [(None, 1), (0, None), (1, 1), (2, 0), (77_777, 1)]
    return documents(spark, rows), table(spark, labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def calibrated(labelled_corpus):
    return calibrate_cutoffs(*labelled_corpus)


def test_metrics_match_brute_force_on_edge_cases(spark, calibrated):
    rng = random.Random(0)
    rows = EDGE_CASE_DOCUMENTS + [(n, "a " * n, "en") for n in (7, 8, 9, 19, 20)]
    rows += [(100 + n, "".join(rng.choices("a #\n", k=n * 9)), "en") for n in range(40)]
    block = generate_text("block", 15)
    rows += [
        (200 + n, f"{block} {generate_text(n, n)} {block}", "en") for n in (69, 70)
    ]
    input_df = add_conflicting_columns(
        documents(spark, rows), "words", "n_words", "stratum", "cutoffs"
    )
    result_df = evaluate_documents(input_df, calibrated)
    assert_rows(
        result_df.select("doc_id", *MEASURES, "base_failed"),
        [expected_quality_metrics(*r) for r in rows],
    )
    assert [expected_quality_metrics(*row)[-1] for row in rows[-2:]] == [True, False]
    assert result_df.where("base_failed AND kept").isEmpty()

    filtered_df = filter_by_rules(input_df, calibrated)
    assert filtered_df.columns == input_df.columns
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        result_df.where("kept").select("doc_id")
    )


def test_cutoffs_bound_false_rejection_rate_on_unseen_documents(spark, calibrated):
    assert {row.stratum for row in calibrated.collect()} == {"en", None, "code"}
    good_rows = [
        (n, generate_noisy_text(n, random_code_ratio(n)), "code")
        for n in range(5000, 6000)
    ]
    assert (
        evaluate_documents(documents(spark, good_rows), calibrated)
        .where("NOT kept")
        .count()
        <= 50
    )

    rows = [
        (n, generate_noisy_text(n, 1), lang)
        for n, lang in enumerate(["en", None, "rare", "new"])
    ]
    rows += [
        (4, generate_noisy_text(4, 0.02), "en"),
        (5, generate_noisy_text(5, 0.5), "code"),
    ]
    assert_rows(
        evaluate_documents(documents(spark, rows), calibrated).select(
            "doc_id", "failed_rules"
        ),
        list(enumerate(["symbols", "symbols", "", "", "", ""])),
    )


def test_calibration_applies_multiple_testing_correction(spark):
    # With 100 good documents and none rejected, p = 0.006: significant for a single test,
    # but not after correcting for 14 tests.
    rows = [(n, generate_noisy_text(n, n >= 200), "ab"[n % 2]) for n in range(240)]
    labels_df = table(spark, [(n, int(n < 200)) for n in range(240)], LABEL_SCHEMA)
    assert calibrate_cutoffs(documents(spark, rows), labels_df).isEmpty()
    assert calibrate_cutoffs(documents(spark, rows[::2]), labels_df).count() == 1


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 1), (0, 60), (1, 30), (7, 200), (900, 20_000)]
    result_df = table(spark, cases, "k long, n long").withColumn(
        "p", binomial_cdf(col("k"), col("n"), 0.05)
    )

    def exact_cdf(k, n):
        return float(
            Fraction(sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n)
        )

    assert_rows(result_df, [(k, n, exact_cdf(k, n)) for k, n in cases])


def test_empty_input_returns_no_cutoffs_or_rows(spark):
    empty_cutoffs_df = calibrate_cutoffs(
        documents(spark, []), table(spark, [], LABEL_SCHEMA)
    )
    assert evaluate_documents(documents(spark, []), empty_cutoffs_df).collect() == []
    assert (
        calibrate_and_evaluate(
            documents(spark, []), table(spark, [], LABEL_SCHEMA)
        ).collect()
        == []
    )
    assert (
        filter_by_rules(
            documents(spark, [(1, generate_text(1)), (2, "short")]), empty_cutoffs_df
        ).count()
        == 1
    )


def test_job_drops_only_low_quality_documents_without_python_udfs(spark, sample_shop):
    result_df = queries.rule_verdicts(spark, sample_shop)
    assert not re.search("Python|Arrow|Pandas|Exchange hash", plan_of(result_df))
    rows = to_tuples(result_df)
    input_rows = read_sample_rows(sample_shop, "documents", "doc_id", "text")
    assert sorted(row[:7] for row in rows) == sorted(
        expected_quality_metrics(*row) for row in input_rows
    )
    quality = dict(read_sample_rows(sample_shop, "labels", "doc_id", "quality"))
    cutoff_rejections = Counter(
        quality.get(row[0]) for row in rows if not row[6] and not row[7]
    )
    assert cutoff_rejections[0] >= 10 and cutoff_rejections[1] == 0


def test_filter_tokenizes_each_text_once(spark, calibrated):
    plan = plan_of(
        filter_by_rules(documents(spark, EDGE_CASE_DOCUMENTS), calibrated), "formatted"
    )
    assert plan.count("regexp_extract_all") == 1
    assert not re.search("Python|Arrow|Pandas", plan)


def test_single_pass_matches_separate_calibration_and_evaluation(
    spark, labelled_corpus, calibrated
):
    corpus_df, labels_df = labelled_corpus
    input_df = add_conflicting_columns(
        corpus_df.union(documents(spark, EDGE_CASE_DOCUMENTS)),
        "label",
        "kept",
        "stratum",
    )
    assert_rows(
        calibrate_and_evaluate(input_df, labels_df),
        to_tuples(evaluate_documents(input_df, calibrated)),
    )


def test_non_broadcast_label_join_does_not_shuffle_text(
    spark, labelled_corpus, calibrated, monkeypatch
):
    def certify_spy(labelled_df, *args):
        plans.append(plan_of(labelled_df, "formatted"))
        return original_certify(labelled_df, *args)

    plans = []
    original_certify = quality_rules._certify
    monkeypatch.setattr(quality_rules, "_certify", certify_spy)
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert set(calibrate_cutoffs(*labelled_corpus).collect()) == set(
            calibrated.collect()
        )
    shuffle_inputs = re.findall(
        r"Exchange\nInput .*: (.*)\nArguments: hashpartitioning", plans[0]
    )
    assert any("n_words#" in columns for columns in shuffle_inputs)
    assert not any("text#" in columns for columns in shuffle_inputs)
