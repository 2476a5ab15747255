"""Test that source mixing meets its targets using exponentially tilted sampling rates."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from shoptrail.llm import queries
from shoptrail.llm.mixing import (
    count_copies,
    measure_documents,
    plan_mix,
    resample_documents,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_sample_rows,
    table,
    add_conflicting_columns,
)
from tests.support import to_multiset, to_tuples

WEIGHT_SCHEMA = "source string, weight double"


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def allocate_by_weight(sizes, weights, scale=1.5, cap=2):
    """Allocate target sizes by source weight, redistributing any excess over a source's cap."""
    targets = {source: 0.0 for source in sizes if not weights.get(source)}
    while pending := sizes.keys() - targets.keys():
        per_weight = (scale * sum(sizes.values()) - sum(targets.values())) / sum(
            map(weights.get, pending)
        )
        capped = {
            source
            for source in pending
            if per_weight * weights[source] > cap * sizes[source]
        }
        targets |= {
            name: min(cap * sizes[name], per_weight * weights[name])
            for name in capped or pending
        }
    return targets


def assert_balanced(mix_df, weights, scale=1.5, cap=2):
    by_source = mix_df.toPandas().groupby("source", dropna=False)
    groups = {group.source.iloc[0]: group for _, group in by_source}
    sizes = {name: group["size"].sum() for name, group in groups.items()}
    targets = allocate_by_weight(sizes, weights, scale, cap)
    for name, group in groups.items():
        size, target = group["size"], targets[name]
        assert set(group.source_size) == {size.sum()}
        assert group.target.to_numpy() == pytest.approx(target)
        assert (group.rate * size).sum() == pytest.approx(target, rel=2e-4)
        assert (
            abs((group.copies * size).sum() - target) <= size.max() / 2 + 2e-4 * target
        )
        assert (abs(group.copies - group.rate) < 1).all() and group.copies.max() <= cap
        unclipped = group[
            group.rate.between(1e-200, cap, inclusive="neither") & (size > 0)
        ]
        tilts = (np.log(unclipped.rate / scale) / unclipped["size"]).to_numpy()
        assert tilts == pytest.approx(tilts[::-1])


def test_edge_case_documents_are_resampled_as_planned(spark):
    rows = EDGE_CASE_DOCUMENTS + [
        (n, generate_text(n, n % 90), "en", "abcde"[n % 5]) for n in range(400)
    ]
    weights = {
        "a": 5.0,
        "b": 40.0,
        "c": 1.0,
        "d": 0.0,
        None: 0.02,
        "": 1.0,
        "absent": 3.0,
    }
    input_df = add_conflicting_columns(
        documents(spark, rows), "size", "rate", "target", "copies", "document"
    )
    sizes_df = measure_documents(input_df)
    assert to_multiset(sizes_df.drop("draw")) == Counter(
        (row[0], row[3], count_words(row[1])) for row in rows
    )
    plan = plan_mix(sizes_df, table(spark, weights.items(), WEIGHT_SCHEMA))
    mix_df = count_copies(sizes_df, plan)
    assert_balanced(mix_df, weights)

    resampled_df = resample_documents(input_df.repartition(5), plan)
    assert resampled_df.columns == input_df.columns
    expected = [
        (doc_id,)
        for doc_id, n in to_tuples(mix_df.select("doc_id", "copies"))
        for _ in range(n)
    ]
    assert to_multiset(resampled_df.select("doc_id")) == Counter(expected)


@pytest.mark.parametrize(("scale", "cap"), [(0.05, 1), (2.9, 3), (5, 2)])
def test_extreme_targets_converge(spark, scale, cap):
    rng = random.Random(1)
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 2)), "en", "aab"[n % 3])
        for n in range(300)
    ]
    sizes_df = measure_documents(documents(spark, rows))
    weights = {"a": 1.0, "b": 30.0}
    plan = plan_mix(sizes_df, table(spark, weights.items(), WEIGHT_SCHEMA), scale, cap)
    assert_balanced(count_copies(sizes_df, plan), weights, scale, cap)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_empty_or_blank_input_yields_zero_copies(spark, rows):
    sizes_df = measure_documents(documents(spark, rows))
    mix_df = count_copies(sizes_df, queries.plan_standard_mix(sizes_df))
    assert to_tuples(mix_df.select("target", "copies")) == [(0.0, 0)] * len(rows)


def test_job_assigns_round_robin_weights_and_is_deterministic(spark, sample_shop):
    sources = sorted(
        {source for (source,) in read_sample_rows(sample_shop, "documents", "source")}
    )
    mix_df = queries.source_mix(spark, sample_shop)
    assert_balanced(
        mix_df, {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    )
    assert mix_df.where("taken != copies * size").isEmpty()

    repartitioned_df = measure_documents(
        queries.read_table(spark, sample_shop, "documents").repartition(7)
    )
    rerun_df = count_copies(
        repartitioned_df, queries.plan_standard_mix(repartitioned_df)
    )
    assert to_multiset(rerun_df.select("doc_id", "copies")) == to_multiset(
        mix_df.select("doc_id", "copies")
    )
