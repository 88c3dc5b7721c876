"""CSV staging and JSON messages: exact round trips of odd rows."""

from __future__ import annotations

import json
import os

import pytest

from tests.conftest import rows_of
from tests.feeds import feed
from tillroll import schema
from tillroll.sources.csv_feed import stage_csv, stage_split_csv
from tillroll.sources.messages import feed_messages

# Made-up rows with the awkward cases: quotes, commas, newlines, '' against NULL, non-ASCII text.
ODD = [
    {"customer_first_name": "Zoë", "product_description": 'Line one,\n"quoted", line two',
     "_file": "MOCK_DATA (3).csv", "_line": 2},
    {"customer_first_name": "", "customer_last_name": None, "store_city": "",
     "_file": "MOCK_DATA (3).csv", "_line": 3},
    {"customer_first_name": "  padded\t", "product_name": "北京 toy",
     "_file": "MOCK_DATA (3).csv", "_line": 4},
    {"sale_quantity": "n/a", "_file": "MOCK_DATA.csv", "_line": 2},
    {"supplier_address": "a+b %20 c", "_file": "MOCK_DATA (10).csv", "_line": 2},
]


def _csv_field(v):
    return "" if v is None else '"' + str(v).replace('"', '""') + '"'


def write_csv(folder, staged_rows):
    by_file = {}
    for r in sorted(staged_rows, key=lambda r: (r["load_file"], r["load_line"])):
        by_file.setdefault(r["load_file"], []).append(r)
    for name, rows in by_file.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(",".join(schema.STAGING_COLUMNS) + "\n")
            for r in rows:
                f.write(",".join(_csv_field(r[c]) for c in schema.STAGING_COLUMNS) + "\n")


@pytest.mark.parametrize("multiline", [True])
def test_csv_round_trip(spark, scratch, multiline):
    staged = feed(spark, ODD)
    write_csv(scratch, [r.asDict() for r in staged.collect()])
    back = stage_csv(spark, os.path.join(scratch, "*.csv"), multiline=multiline)
    assert back.columns == schema.STAGING_SCHEMA.fieldNames()
    assert rows_of(back) == rows_of(staged)


def test_csv_malformed_record_fails(spark, scratch):
    with open(os.path.join(scratch, "MOCK_DATA.csv"), "w") as f:
        f.write(",".join(schema.STAGING_COLUMNS) + "\n" + '"unterminated,1,2\n')
    with pytest.raises(Exception):
        stage_csv(spark, os.path.join(scratch, "*.csv")).collect()


def test_a_file_read_in_many_blocks_gives_the_same_records(spark, scratch):
    texts = ['two\nlines', 'a "quoted\n\n" word,\n', "plain", "", None, '"', "\n", "crlf\r\nkept"]
    rows = [{"product_description": texts[i % len(texts)], "id": str(i), "_line": i + 2} for i in range(200)]
    staged = feed(spark, rows)
    write_csv(scratch, [r.asDict() for r in staged.collect()])
    pattern, setting = os.path.join(scratch, "*.csv"), "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "3000")
    try:
        back = stage_split_csv(spark, pattern)
        assert spark.read.text(pattern).rdd.getNumPartitions() > 10
        assert back.columns == schema.STAGING_SCHEMA.fieldNames()
        assert rows_of(back) == rows_of(staged)
    finally:
        spark.conf.set(setting, before)
    assert rows_of(stage_csv(spark, pattern)) == rows_of(staged)


def test_a_quote_that_never_closes_fails(spark, scratch):
    with open(os.path.join(scratch, "MOCK_DATA.csv"), "w") as f:
        f.write(",".join(schema.STAGING_COLUMNS) + "\n" + '"unterminated,1,2\n')
    with pytest.raises(Exception):
        stage_split_csv(spark, os.path.join(scratch, "*.csv")).collect()


def test_csv_no_file_fails(spark, scratch):
    with pytest.raises(Exception):
        stage_csv(spark, os.path.join(scratch, "nothing-*.csv")).collect()


def test_messages_parse_back(spark):
    staged = feed(spark, ODD)
    out = feed_messages(staged).collect()
    assert [(r["load_file"], r["load_line"]) for r in out] == [
        ("MOCK_DATA.csv", 2), ("MOCK_DATA (3).csv", 2), ("MOCK_DATA (3).csv", 3),
        ("MOCK_DATA (3).csv", 4), ("MOCK_DATA (10).csv", 2)]
    source = {(r["load_file"], r["load_line"]): r for r in staged.collect()}
    for r in out:
        body = json.loads(r["body"])
        assert list(body) == schema.STAGING_COLUMNS
        original = source[(r["load_file"], r["load_line"])]
        assert body == {c: ("" if original[c] is None else original[c])
                        for c in schema.STAGING_COLUMNS}
        assert "Zoë" in r["body"] or "Zoë" not in json.dumps(body, ensure_ascii=False)
