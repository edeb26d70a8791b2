"""Merging a line archive while it grows: no line lost, doubled or hidden."""

from collections import Counter

import pytest

from murmuration.streaming import archive_merge, sinks

HOUR = archive_merge.HOUR_MS


def add(spark, archive, batch_id, lines):
    sinks.write_lines(spark.createDataFrame(lines, "batch_ms long, line string"), "line", archive, batch_id, ["batch_ms"])


def test_merge_while_lines_arrive(spark, scratch, monkeypatch):
    archive, merged = f"{scratch}/lines", f"{scratch}/merged"
    # Made-up lines; the last batch has one that is hours late.
    batches = [[(5000, "a"), (5000, "a"), (10000, "")], [(HOUR + 5000, "b\n")], [(HOUR + 5000, "c"), (5000, "late")]]
    want = Counter()

    def seen():
        return Counter((r.batch_ms, r.line) for r in archive_merge.read_archive(spark, archive, merged).collect())

    for number, lines in enumerate(batches):
        add(spark, archive, number, lines)
        want.update((ms, line.replace("\n", "\\n")) for ms, line in lines)
        assert seen() == want
        archive_merge.merge_archive(spark, archive, merged)
        assert seen() == want

    def failing(*args):
        raise OSError("made up for this test: stopped before the note")

    monkeypatch.setattr(archive_merge, "_note", failing)
    with pytest.raises(OSError):
        archive_merge.merge_archive(spark, archive, merged, stopped=True)
    monkeypatch.undo()
    assert seen() == want
    for _ in range(2):
        archive_merge.merge_archive(spark, archive, merged, stopped=True)
        assert seen() == want
    files = {(r.batch_ms // HOUR, r.file) for r in archive_merge.read_archive(spark, archive, merged).collect()}
    assert len(files) == 2


def test_large_hours_have_several_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(archive_merge, "FILE_BYTES", 1000)
    add(spark, f"{scratch}/lines", 0, [(5000, f"line {n:04}") for n in range(500)])
    archive_merge.merge_archive(spark, f"{scratch}/lines", f"{scratch}/merged", stopped=True)
    found = archive_merge.read_archive(spark, f"{scratch}/lines", f"{scratch}/merged")
    assert found.select("line").distinct().count() == found.count() == 500
    assert 1 < found.select("file").distinct().count() <= 5
