"""Forum listings in JSON files through to JSON records. All posts are made up for the test."""

import json
from datetime import datetime

import pytest

from revlens.plans.jobs import collect_posts
from revlens.sources.tables import KEYWORD_TAXONOMY, REVIEW_ROWS, read_landed_listing

BODY = 'She said "try it" \\ twice,\nthen left 🧴 and never came back to the shop.   end'


def post(key, **fields):
    return {"kind": "t3", "data": {"id": key, "title": "", "selftext": BODY, "created_utc": 1600000000.123457, "score": 3, **fields}}


def test_posts_survive_the_round_trip(spark, tmp_path):
    landed = tmp_path / "landed"
    landed.mkdir()
    pages = [{"page_id": 1, "community": "c", "fetched_at": "2023-01-01T00:00:00.000001Z", "data": {"after": None, "children": [post("a", score=1), post("b", selftext="short")]}},
             {"page_id": 2, "community": "c", "fetched_at": "2023-01-01T00:00:00.000002Z", "data": {"after": "t3_a", "children": [post("a"), post("d", score=None, title=None)]}},
             {"page_id": 3, "community": "c"}]
    (landed / "one.json").write_text(json.dumps(pages[:2], indent=4), encoding="utf-8")
    (landed / "two.json").write_text(json.dumps(pages[2:], indent=1, ensure_ascii=False), encoding="utf-8")
    listing = read_landed_listing(spark, str(landed))
    assert {(r.page_id, r.after_cursor, len(r.children)) for r in listing.collect()} == {(1, None, 2), (2, "t3_a", 2), (3, None, 0)}
    review = {"review_id": 9, "shard": "s", "line_no": 1, "review_text": "an honest review that is long enough to keep"}
    reviews = spark.createDataFrame([tuple(review.get(f.name) for f in REVIEW_ROWS.fields)], REVIEW_ROWS)
    taxonomy = spark.createDataFrame([], KEYWORD_TAXONOMY)
    for _ in range(2):  # a rerun replaces what the first run wrote
        got = {r.post_id: r for r in collect_posts(listing, reviews, taxonomy, str(tmp_path / "out")).collect()}
        assert set(got) == {"a", "d", "9"} and spark.read.parquet(str(tmp_path / "out/tables/posts")).count() == 3
    assert got["a"].body == BODY and got["a"].score == 3 and got["a"].title == ""   # the page fetched last wins, by a microsecond
    assert got["a"].created_at.replace(tzinfo=None) in (datetime.fromtimestamp(1600000000.123457), datetime(2020, 9, 13, 12, 26, 40, 123457))
    assert got["d"].score is None and got["9"].created_at is None
    (landed / "broken.json").write_text("[{", encoding="utf-8")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_landed_listing(spark, str(landed)).collect()
