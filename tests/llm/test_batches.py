"""Test that tasks use bounded memory and release it when they finish. All texts are synthetic."""

from unittest.mock import Mock

import pyarrow as pa
import pytest

from daybook.llm.batches import SLICE_BYTES, each_slice, text_slices
from daybook.llm.language_id import fit_language_model
from daybook.session import BATCH_BYTES_SETTING


@pytest.mark.parametrize(("own_limit", "most_megabytes"), [(None, 5), ("1m", 2)])
def test_arrow_batch_size_is_bounded_for_long_texts(spark, own_limit, most_megabytes):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"texts": [len(batch)], "size": [batch.nbytes]})

    session = spark.newSession()
    if own_limit:
        session.conf.set(BATCH_BYTES_SETTING, own_limit)
    input_df = session.range(0, 200, 1, 1).selectExpr(
        "repeat('word ', 20000) || id AS text", "string(NULL) AS lang"
    )
    accepted_df = fit_language_model(input_df).identify(input_df).filter("NOT rejected")
    batch_stats = accepted_df.mapInArrow(
        measure_batches, "texts BIGINT, size BIGINT"
    ).collect()
    assert sum(batch.texts for batch in batch_stats) == 200
    assert max(batch.size for batch in batch_stats) < most_megabytes << 20


@pytest.mark.parametrize(
    ("cut", "batch"),
    [(each_slice, pa.array(["a"])), (text_slices, pa.record_batch({"text": ["a"]}))],
)
def test_both_memory_pools_release_unused_memory_before_and_after_task(
    monkeypatch, cut, batch
):
    pools = {"default_memory_pool": Mock(), "system_memory_pool": Mock()}
    for name, pool in pools.items():
        monkeypatch.setattr(pa, name, Mock(return_value=pool))
    assert sum(map(len, cut([batch] * 3))) == 3
    assert [pool.release_unused.call_count for pool in pools.values()] == [2, 2]


def test_text_slices_combines_small_batches_and_preserves_rows():
    table = pa.table({"text": [f"{i:09}" * 10_000 for i in range(50)] + [None, ""]})
    slices = list(text_slices(table.to_batches(max_chunksize=3)))
    assert pa.Table.from_batches(slices).equals(table)
    assert len(slices) == 3 and all(
        text_slice.nbytes <= SLICE_BYTES + 90_000 for text_slice in slices
    )
    assert not list(text_slices([]))
