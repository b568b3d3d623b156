"""The files jobs write: counts, names and order inside and across files."""

from __future__ import annotations

import glob
import os

from recordflow.plans import pairs, traffic, words


def part_files(folder: str, suffix: str = ".txt") -> list[str]:
    return sorted(f for f in glob.glob(os.path.join(folder, "**", "part-*"), recursive=True)
                  if f.endswith(suffix) or suffix == "")


def read(path: str) -> list[str]:
    with open(path, encoding="utf-8", newline="") as fh:
        text = fh.read()
    return text.split("\n")[:-1] if text else []


def test_compaction_writes_at_most_eight_files(spark, small, scratch):
    traffic.traffic_compact(spark, small, out=f"{scratch}/c")
    files = part_files(f"{scratch}/c")
    assert 1 <= len(files) <= 8 and os.path.exists(f"{scratch}/c/_SUCCESS")


def test_rule_partitioned_counts_use_two_files(spark, small, scratch):
    words.word_count_partitioned(spark, small, out=f"{scratch}/p")
    files = part_files(f"{scratch}/p")
    ids = {int(os.path.basename(f).split("-")[1]) for f in files}
    assert ids <= {0, 1} and len(files) <= 2
    for f in files:
        lines = read(f)
        is_hello = [line.rsplit("\t", 1)[0] == "hello" for line in lines]
        assert all(is_hello) if "part-00000" in f else not any(is_hello)


def test_hash_shards_are_sorted_files(spark, small, scratch):
    traffic.traffic_hash_shards(spark, small, out=f"{scratch}/h")
    for f in part_files(f"{scratch}/h"):
        ids = read(f)
        assert ids == sorted(ids, key=lambda s: s.encode())


def test_total_order_files_concatenate_sorted(spark, small, scratch):
    pairs.total_order_sort(spark, small, out=f"{scratch}/t")
    firsts = []
    for f in part_files(f"{scratch}/t"):
        values = [int(line.split("\t")[0]) for line in read(f)]
        assert values == sorted(values)
        firsts += values
    assert firsts == sorted(firsts)


def test_sorted_pairs_file_order(spark, small, scratch):
    pairs.pair_sort(spark, small, out=f"{scratch}/s")
    got = []
    for f in part_files(f"{scratch}/s/pairs"):
        got += [tuple(int(x) for x in line.split("\t")) for line in read(f)]
    assert got == sorted(got) and len(got) == len(set(got))


def test_grep_counts_written_by_decreasing_count(spark, small, scratch):
    words.grep_count_sorted(spark, small, out=f"{scratch}/g")
    counts = []
    for f in part_files(f"{scratch}/g"):
        counts += [int(line.rsplit("\t", 1)[1]) for line in read(f)]
    assert counts == sorted(counts, reverse=True)


def test_codec_outputs_use_usual_extensions(spark, small, scratch):
    traffic.compressed_text_roundtrip(spark, small, out=f"{scratch}/z")
    for codec, ext in traffic.CODECS.items():
        files = part_files(f"{scratch}/z/{codec}", "")
        assert files and all(f.endswith(ext) for f in files)
        assert os.path.exists(f"{scratch}/z/{codec}/_SUCCESS")


def test_each_route_is_one_file(spark, small, scratch):
    words.word_count_routed(spark, small, out=f"{scratch}/r")
    folders = glob.glob(f"{scratch}/r/route=*")
    assert folders
    for folder in folders:
        assert len(part_files(folder)) == 1


def test_classes_and_named_outputs_are_separate_folders(spark, small, scratch):
    traffic.traffic_by_class(spark, small, out=f"{scratch}/k")
    assert sorted(os.path.basename(p) for p in glob.glob(f"{scratch}/k/id_class=*")) == [
        "id_class=0", "id_class=1"]
    traffic.traffic_named_outputs(spark, small, out=f"{scratch}/n")
    assert sorted(os.path.basename(p) for p in glob.glob(f"{scratch}/n/output=*")) == [
        "output=rejects", "output=totals"]
