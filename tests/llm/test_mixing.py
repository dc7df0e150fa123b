import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ludorec.llm import jobs, mixing
from ludorec.llm.mixing import (
    MixtureConfig,
    mix_sources,
    schedule_period,
    schedule_sources,
)
from ludorec.runtime.small_tables import create_local_relation
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows


def make_corpus_df(spark, sizes, *extra_rows):
    sources = [name for name, size in sizes.items() for _ in range(size)]
    rows = [*enumerate(sources), *extra_rows]
    return with_conflicting_columns(
        create_local_relation(spark, rows, "doc_id BIGINT, source STRING")
    )


def assert_proportional_mix(slot_sources, weights):
    total = sum(weights.values())
    slot_counts = Counter()
    for n_slots, source in enumerate(slot_sources, 1):
        slot_counts[source] += 1
        assert all(
            abs(slot_counts[name] - Fraction(weight * n_slots, total)) < 1
            for name, weight in weights.items()
        )


def get_slot_sources(rows):
    """Return the source of each selected slot, asserting slots are contiguous with one block each."""
    blocks = sorted({(row.slot, row.block, row.source) for row in rows if row.selected})
    assert [slot for slot, _, _ in blocks] == list(range(len(blocks)))
    return [source for _, _, source in blocks]


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=12))
def test_each_source_stays_within_one_block_of_target_share(shares):
    weights = {str(index): share for index, share in enumerate(shares)}
    source_by_slot = {
        slot: name for name, slots in schedule_period(weights).items() for slot in slots
    }
    assert_proportional_mix(
        [source_by_slot[slot] for slot in range(sum(shares))] * 2, weights
    )


def test_explicit_weights_apply_until_a_source_is_exhausted(spark, any_size):
    docs = make_corpus_df(spark, {"hot": 900, "books": 200, None: 81, "unwanted": 5})
    mixture = MixtureConfig(
        {"hot": 0.5, "books": 0.3, None: 0.2, "absent": 4}, block_rows=2
    )
    rows = schedule_sources(docs, mixture).collect()
    slot_sources = get_slot_sources(rows)
    assert_proportional_mix(slot_sources, {"hot": 5, "books": 3, None: 2})
    assert (
        slot_sources.count(None) == 41
        and len({row.doc_id for row in rows}) == len(rows) == 1186
    )
    for row in rows:
        if row.source == "unwanted":
            assert (row.weight, row.slot, row.selected) == (0, None, False)
        else:
            weight = Fraction(str(row.weight))
            window = math.floor(row.block / weight), math.ceil((row.block + 1) / weight)
            assert (
                row.release,
                row.deadline,
            ) == window and row.release <= row.slot < row.deadline


def test_default_weights_downsample_only_the_large_source(spark):
    docs = make_corpus_df(spark, {"hot": 900, "a": 50, "b": 49, "tiny": 1})
    mixture = MixtureConfig(block_rows=1)
    schedule = schedule_sources(docs, mixture)
    slot_counts = Counter(get_slot_sources(schedule.collect()))
    assert slot_counts.pop("hot") in range(475, 490) and slot_counts == {
        "a": 50,
        "b": 49,
        "tiny": 1,
    }
    assert collect_sorted_rows(
        schedule_sources(docs.repartition(7), mixture)
    ) == collect_sorted_rows(schedule)


def test_weight_below_resolution_does_not_truncate_selection(spark, monkeypatch):
    monkeypatch.setattr(mixing, "STRETCH_SLOTS", 100)
    docs = make_corpus_df(spark, {"a": 500, "b": 500, "tiny": 1})
    schedule = schedule_sources(docs, MixtureConfig(damping=1, block_rows=1))
    assert schedule.filter("selected").count() == 1001


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 4) | st.integers(1, 90), min_size=1), st.integers(1, 40))
def test_segmented_schedule_matches_single_pass(shares, segment_length):
    segments = mixing.ScheduleSegments(shares, sum(shares), segment_length)
    carryover = [
        row for segment in range(len(segments)) for row in segments.carried(segment)
    ]
    capacities = [capacity for _, source, capacity in carryover if source is None]
    slots = {source: [] for source in range(len(shares))}
    for segment in range(len(segments)):
        segment_carryover = {
            src: capacity
            for target, src, capacity in carryover
            if target == segment and src is not None
        }
        for source, *_, slot in segments.turns(segment, segment_carryover, capacities):
            slots[source].append(slot)
    assert slots == schedule_period(dict(enumerate(shares)))


def test_long_period_retains_small_sources_and_keeps_prefixes_proportional(spark):
    sizes = {"hot": 70_000} | {f"s{n}": 401 + 4 * n for n in range(200)}
    mixture = MixtureConfig(block_rows=1)
    docs = create_local_relation(spark, sizes.items(), "source STRING, n BIGINT")
    docs = docs.selectExpr("explode(sequence(1, n)) AS doc_id", "source")
    selected = (
        schedule_sources(docs, mixture).filter("selected").toArrow().sort_by("slot")
    )
    slot_sources = np.array(selected["source"].to_pylist())
    below_mean = {
        name: n for name, n in sizes.items() if n <= sum(sizes.values()) / len(sizes)
    }
    assert (
        np.isin(slot_sources, list(below_mean)).sum()
        == sum(below_mean.values())
        > 100_000
    )
    n_slots = np.arange(1, len(slot_sources) + 1)
    assert np.array_equal(selected["slot"], n_slots - 1)
    for name, weight in mixture.targets(sizes).items():
        lag = (
            np.cumsum(slot_sources == name) * weight.denominator
            - n_slots * weight.numerator
        )
        assert np.abs(lag).max() < weight.denominator


def test_high_precision_weights_are_exact(spark, any_size, monkeypatch):
    monkeypatch.setattr(mixing, "STRETCH_SLOTS", 500)
    weights = {"a": 1000 * math.pi, "b": 1000 * math.e, "c": math.sqrt(2) / 3}
    sizes = {"a": 900, "b": 600, "c": 2}
    mixture = MixtureConfig(weights, block_rows=1)
    rows = schedule_sources(make_corpus_df(spark, sizes), mixture).collect()
    targets = mixture.targets(sizes)
    assert_proportional_mix(get_slot_sources(rows), targets)
    assert (
        get_slot_sources(rows).count("b") == 600
        and len({row.slot for row in rows}) == 1502
    )
    for row in rows:
        weight = targets[row.source]
        window = math.floor(row.block / weight), math.ceil((row.block + 1) / weight)
        assert (
            row.release,
            row.deadline,
        ) == window and row.release <= row.slot < row.deadline


def test_mixing_does_not_schedule_slots_far_beyond_selection(spark):
    mixed = mix_sources(
        make_corpus_df(spark, {"a": 9, "b": 9}), MixtureConfig({"a": 1, "b": 1e-30})
    )
    assert [row.source for row in mixed.collect()] == ["a"] * 9


def test_mixing_preserves_columns_duplicates_and_schedule_order(spark):
    docs = make_corpus_df(spark, {"a": 5, "b": 6}, (None, "a"), (None, "a"))
    mixed = mix_sources(docs, MixtureConfig({"a": 1, "b": 1}, block_rows=1))
    rows = [row[:2] for row in mixed.collect()]
    assert mixed.columns == docs.columns and rows.count((None, "a")) == 2
    assert [source for _, source in dict.fromkeys(rows)] == ["a", "b"] * 6


def test_handles_empty_input_and_non_positive_weights(spark):
    assert mix_sources(make_corpus_df(spark, {})).collect() == []
    assert (
        mix_sources(make_corpus_df(spark, {"a": 3}), MixtureConfig({"a": 0})).collect()
        == []
    )
    with pytest.raises(ValueError, match="not negative"):
        MixtureConfig({"a": -1})


def test_job_schedules_every_document(spark, sample_dir):
    rows = jobs.source_mixing(spark, sample_dir).collect()
    assert len(rows) == jobs.read_corpus(spark, sample_dir).count()
    assert_proportional_mix(
        get_slot_sources(rows), {row.source: round(row.weight * 10**6) for row in rows}
    )
