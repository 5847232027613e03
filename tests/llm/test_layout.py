"""Address lists, source mixing, sharding and the whole pipeline."""

import datetime

import pytest

import corpus_pipeline
from rollframe.llm.mixing import cycle_slots, mix_sources, slot_shares, smoothed_weights
from rollframe.llm.sharding import document_shards, longest_first, shard_documents
from rollframe.llm.url_lists import allowed_captures, check_captures


def _day(number: int) -> datetime.datetime:
    return datetime.datetime(2024, 1, 1) + datetime.timedelta(days=number)


def test_captures_meet_the_entries_in_force_when_fetched(spark):
    entries = spark.createDataFrame([
        ("spam", "Bad.org", True, _day(10)), ("spam", "bad.org", False, _day(40)), ("spam", "bad.org", True, _day(90)),
        ("ads", "ok.org/x/", True, _day(0)), ("ads", "ok.org/x", False, _day(5)), ("ads", "ok.org/x", True, _day(5)),
        ("ads", None, True, _day(0)), (None, "ok.org", True, _day(0)), ("ads", "ok.org", None, _day(0)),
    ], "list_name string, address string, listed boolean, effective_at timestamp")
    captures = spark.createDataFrame([
        ("https://www.bad.org/a", _day(9), 0), ("https://www.bad.org/a", _day(10), 1), ("http://BAD.org:80", _day(39), 1),
        ("http://bad.org", _day(40), 0), ("http://u@bad.org?q", _day(200), 1), ("http://notbad.org", _day(20), 0),
        ("http://ok.org/x/y", _day(6), 1), ("http://ok.org/xy", _day(6), 0), ("http://sub.ok.org/x", _day(6), 0),
        (None, _day(6), 0), ("http://bad.org", None, 0), ("/x", _day(6), 0), ("http://bad.org", _day(39), 1),
        ("http://bad.org", _day(39), 1),
    ], "url string, fetched_at timestamp, since int")
    got = check_captures(captures, entries)
    assert got.count() == captures.count()
    assert all(len(r.lists) == r.since for r in got.collect())
    assert allowed_captures(captures, entries).count() == captures.where("since = 0").count()
    assert check_captures(captures, entries.limit(0)).where("size(lists) > 0").count() == 0
    assert check_captures(captures.limit(0), entries).count() == 0


@pytest.mark.parametrize("weights", [{"a": 1}, {"a": 5, "b": 3, "c": 1.7, "d": 0.1}, {str(k): k + 1 for k in range(40)}])
def test_no_source_is_a_block_away_from_its_weight(weights):
    shares = slot_shares(weights, 500)
    slots = cycle_slots(shares)
    assert sorted(slot for of in slots.values() for slot in of) == list(range(500))
    for source, share in shares.items():
        placed = 0
        for slot in range(500):
            placed += slot in slots[source]
            assert abs(placed - (slot + 1) * share / 500) < 1


def test_long_mixes_keep_exact_weights():
    rows = {"large": 17_000 * 16, **{str(k): 1_800 * 16 for k in range(19)}, "rare": 1}
    weights = smoothed_weights(rows)
    slots = cycle_slots(slot_shares(weights), {source: -(-count // 16) for source, count in rows.items()})
    end, total = sum(map(len, slots.values())), sum(weights.values())
    assert all(abs(len(of) - end * weights[source] / total) < 1.001 for source, of in slots.items())


def test_thousands_of_sources_are_mixed(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "cast(id % 1500 as string) as source")
    rows = mix_sources(docs).collect()
    assert {r.doc_id for r in rows} == set(range(3000))
    assert sorted(r.mix_position for r in rows) == list(range(len(rows)))


def test_mix_holds_every_document_at_target_weights(spark):
    docs = spark.createDataFrame([(k, "big" if k % 4 else "small") for k in range(4000)], "doc_id long, source string")
    rows = sorted(mix_sources(docs, {"big": 1, "small": 1, "absent": 3}, block_rows=10).collect(), key=lambda r: r.mix_position)
    assert [r.mix_position for r in rows] == list(range(len(rows)))
    assert {r.doc_id for r in rows} == set(range(4000))
    assert len({(r.doc_id, r.mix_epoch) for r in rows}) == len(rows)
    for end in range(500, len(rows), 500):
        assert abs(sum(r.source == "big" for r in rows[:end]) - end / 2) <= 20
    with pytest.raises(ValueError):
        mix_sources(docs, {"big": 1})


def test_largest_groups_go_first_to_the_lightest_shard():
    assert longest_first([("a", 7), ("b", 5), ("c", 4), ("d", 3), ("e", 1)], 2) == {"a": 0, "b": 1, "c": 1, "d": 0, "e": 1}


def test_shards_hold_near_equal_bytes_and_whole_groups(spark, sf001):
    rows = document_shards(spark, sf001).collect()
    sizes, slots, groups = {}, {}, {}
    for row in rows:
        sizes[row.shard] = sizes.get(row.shard, 0) + row["size"]
        slots.setdefault(row.shard, []).append(row.slot)
        groups.setdefault((row.text_crc32, row["size"]), set()).add(row.shard)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) < 0.01 * min(sizes.values())
    assert all(sorted(of) == list(range(len(of))) for of in slots.values())
    assert all(len(of) == 1 for of in groups.values())


def test_odd_rows_are_mixed_and_sharded(odd_docs, no_docs):
    assert {r.doc_id for r in mix_sources(odd_docs).collect()} == set(range(1, 8))
    assert mix_sources(no_docs).count() == 0
    again = mix_sources(mix_sources(odd_docs))
    assert again.columns == [*odd_docs.columns, "mix_position", "mix_epoch"]
    assert mix_sources(mix_sources(no_docs)).columns == again.columns
    sharded = shard_documents(odd_docs, 3)
    assert sharded.count() == odd_docs.count() and sharded.columns == [*odd_docs.columns, "shard"]
    assert shard_documents(no_docs).count() == 0


def test_pipeline_keeps_clean_documents_and_shards_them(spark, sf0001):
    sharded = corpus_pipeline.run(spark, sf0001)
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert sharded.columns == [*documents.columns, "mix_position", "shard"]
    assert sharded.select("mix_position").distinct().count() == sharded.count()
    # The order of the mix holds over all files: every stretch has nearly the same share of each source.
    sources = [r.source for r in sharded.orderBy("mix_position").collect()]
    common, half = max(set(sources), key=sources.count), len(sources) // 2
    assert abs(sources[:half].count(common) / half - sources.count(common) / len(sources)) < 16 / half
    assert 0.6 * documents.count() < sharded.select("doc_id").distinct().count() < documents.count()
    assert sharded.where("shard not between 0 and 7").count() == 0
