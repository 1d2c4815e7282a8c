"""Byte offsets of lines, compared with a search through each file's bytes."""

from __future__ import annotations

import os
import random
import re

import pytest

from linemill.sources.offsets import read_lines_with_offsets

BOM = b"\xef\xbb\xbf"


def plain_offsets(data: bytes) -> list[tuple[int, str]]:
    """(offset, line) by one regular expression over the whole file."""
    found, at = [], len(BOM) if data.startswith(BOM) else 0
    for match in re.finditer(rb"([^\r\n]*)(\r\n|\r|\n|\Z)", data[at:]):
        if match.group(0):
            offset = match.start() + at if match.start() else 0
            found.append((offset, match.group(1).decode(errors="replace")))
    return found


@pytest.mark.parametrize("block_bytes", ["13", "100", "128m"])
def test_offsets_do_not_depend_on_the_split(spark, scratch_dir, block_bytes):
    chance = random.Random(5)
    files = {}
    for i in range(24):
        ends = [[b"\n"], [b"\r\n"], [b"\r"], [b"\n", b"\r\n", b"\r"]][i % 4]
        lines = [chance.choice(["", "é漢", "word", "two  words", "😀" * 9]).encode() for _ in range(chance.randrange(60))]
        data = b"".join(line + chance.choice(ends) for line in lines)
        files[f"file {i}.txt"] = (BOM if i % 3 == 0 and data else b"") + data + (b"no end" if i % 5 == 0 else b"")
    files["invalid.txt"] = b"a\xffb\rc\n\nd"
    for name, data in files.items():
        with open(os.path.join(scratch_dir, name), "wb") as file:
            file.write(data)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    try:
        got = read_lines_with_offsets(spark, scratch_dir).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    found = {}
    for row in got:
        name = os.path.basename(row.file_path).replace("%20", " ")
        found.setdefault(name, []).append((row.offset, row.line))
    assert {name: sorted(lines) for name, lines in found.items()} == {
        name: plain_offsets(data) for name, data in files.items() if plain_offsets(data)}


def test_repeated_and_nested_inputs_are_read_again(spark, scratch_dir):
    path = os.path.join(scratch_dir, "a.txt")
    with open(path, "w") as file:
        file.write("one\ntwo\n")
    got = read_lines_with_offsets(spark, path, scratch_dir, path).collect()
    assert sorted((r.offset, r.line) for r in got) == [(0, "one")] * 3 + [(4, "two")] * 3
