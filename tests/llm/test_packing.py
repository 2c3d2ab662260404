"""Test mixture packing against a token-by-token simulation of deficit round-robin."""

import random
from collections import Counter, defaultdict, deque
from fractions import Fraction

import numpy as np
import pytest

from saldo.llm.bpe import serialize_token_ids
from saldo.llm.packing import DeficitSchedule, assemble_sequences, pack_mixture
from tests.support import as_multiset, frame, get_executed_plan, rows

WINDOW_SIZE = 32


def table(spark, records):
    columns = {
        "doc_id": "bigint",
        "source": "string",
        "ids": "binary",
        "queue": "string",
    }
    return frame(
        spark,
        columns,
        [(n, s, ids and serialize_token_ids(*ids) or None) for n, s, ids in records],
    )


def generate_corpus(sources, seed=0):
    """Generate documents with sequential token IDs, so that every token is uniquely identifiable."""
    rng = random.Random(seed)
    records = []
    next_token_id = 0
    for doc_id, source in enumerate(sources):
        size = rng.choice([1, 2, 7, 40, 150])
        records.append(
            (doc_id, source, list(range(next_token_id, next_token_id + size)))
        )
        next_token_id += size
    return records


def validate_and_build_windows(segments_df, records):
    """Assert that the segments cover documents and windows exactly; return each window's IDs."""
    windows = defaultdict(list)
    ids_by_doc = {doc_id: ids for doc_id, _, ids in records}
    for segment in sorted(
        segments_df.collect(), key=lambda row: (row.sequence_id, row.offset)
    ):
        ids = np.frombuffer(segment.ids, "<u4").tolist()
        assert (
            ids
            == ids_by_doc[segment.doc_id][
                segment.start : segment.start + segment.length
            ]
            != []
        )
        assert segment.doc_tokens == len(ids_by_doc[segment.doc_id])
        assert segment.offset == len(windows[segment.sequence_id])
        windows[segment.sequence_id] += ids
    assert list(windows) == list(range(len(windows)))
    assert {len(ids) for ids in list(windows.values())[:-1]} <= {WINDOW_SIZE}
    assert Counter(sum(windows.values(), [])) == Counter(
        sum((r[2] or [] for r in records), [])
    )
    return list(windows.values())


def test_partitioned_packing_matches_sequential_round_robin(spark, either_join):
    shares = {
        "web": Fraction(75, 128),
        None: Fraction(51, 128),
        "rare": Fraction(2, 128),
    }
    records = generate_corpus(["web", "web", "web", None, None, "rare"] * 12)
    queues = {
        s: deque(sum((ids for _, doc_source, ids in records if doc_source == s), []))
        for s in shares
    }
    deficits, expected = Counter(), []
    while min(map(len, queues.values())) > WINDOW_SIZE:
        for source, queue in queues.items():
            deficits[source] += shares[source] * WINDOW_SIZE
            while deficits[source] >= 1:
                expected.append(queue.popleft())
                deficits[source] -= 1

    segments_df = pack_mixture(
        table(spark, records), WINDOW_SIZE, {s: float(p) for s, p in shares.items()}
    )

    assert len(expected) > 20 * WINDOW_SIZE
    assert (
        sum(validate_and_build_windows(segments_df, records), [])[: len(expected)]
        == expected
    )


def test_windows_match_corpus_proportions_when_input_is_grouped_by_source(spark):
    records = generate_corpus(["hot"] * 40 + ["b"] * 20 + ["c"] * 10)
    source_by_token = {token: source for _, source, ids in records for token in ids}
    segments_df = pack_mixture(table(spark, records), WINDOW_SIZE)

    assert "Exchange hashpartitioning" not in get_executed_plan(segments_df)
    for window in validate_and_build_windows(segments_df, records)[:-1]:
        source_counts = Counter(map(source_by_token.get, window))
        for source, size in Counter(source_by_token.values()).items():
            assert (
                abs(source_counts[source] - WINDOW_SIZE * size / len(source_by_token))
                < 3
            )


def test_preserves_all_tokens_with_edge_case_rows_and_many_small_sources(spark):
    records = generate_corpus([f"site{n}" for n in range(60)])
    records += [
        (None, None, [7]),
        (61, "a", None),
        (62, "a", []),
        (63, "a", [9] * 20_000),
    ]
    records += records[:2]

    assert validate_and_build_windows(
        pack_mixture(table(spark, records), WINDOW_SIZE, own_queues=3), records
    )
    assert pack_mixture(table(spark, [])).collect() == []


def test_requires_positive_share_for_every_source(spark):
    with pytest.raises(ValueError, match="leave nothing"):
        pack_mixture(table(spark, generate_corpus("ab")), shares={"a": 1.0})
    with pytest.raises(ValueError, match="positive"):
        pack_mixture(table(spark, generate_corpus("ab")), shares={"a": 0.0})


@pytest.mark.parametrize(("rest", "padding"), [(3, WINDOW_SIZE - 3), (4, 0)])
def test_pads_last_window_unless_length_is_power_of_two(spark, rest, padding):
    records = [(1, "a", [5] * 10), (2, "a", [6] * (WINDOW_SIZE - 10 + rest))]

    sequences_df = assemble_sequences(
        pack_mixture(table(spark, records), WINDOW_SIZE), 300, WINDOW_SIZE
    )

    assert as_multiset(rows(sequences_df)) == as_multiset(
        [
            (
                0,
                serialize_token_ids(*[5] * 10, *[6] * (WINDOW_SIZE - 10)),
                WINDOW_SIZE,
                [0, 10],
            ),
            (1, serialize_token_ids(*[6] * rest, *[300] * padding), rest, [0]),
        ]
    )


def test_schedule_is_exact_for_trillions_of_tokens():
    schedule = DeficitSchedule([3 * 10**13, 10**13 + 1, 777], [0.5, 0.4, 0.1], 2048)
    queue_ids = np.array([0, 0, 1, 2])
    offsets = np.array([10**12, 3 * 10**13 - 1, 10**13, 776])

    rounds = schedule.round_of(queue_ids, offsets)

    assert (schedule.handed_out(queue_ids, rounds) <= offsets).all()
    assert (offsets < schedule.handed_out(queue_ids, rounds + 1)).all()
    assert (abs(schedule.turn_start(0 * queue_ids, rounds) - 2048 * rounds) <= 3).all()
