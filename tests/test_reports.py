"""Dashboard reports against plain Python sums over the same made-up rows, with lowered thresholds."""

import random
from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest

from brute_force_rules import round_half_even, round_half_up
from revlens.functions.metrics import TIER_ORDER
from revlens.plans import posts, star

REVIEW = ("review_id long, product_id string, product_name string, brand_name string, secondary_category string, price_usd decimal(8,2), rating int, "
          "is_recommended boolean, sentiment_score decimal(6,4), sentiment_label string, skin_type string, year_month string")


def label(score):
    return "Positive" if score >= Decimal("0.05") else "Negative" if score <= Decimal("-0.05") else "Neutral"


@pytest.fixture(scope="module")
def reviews():
    r = random.Random(8)
    products = [(f"P{k}", f"thing {k // 2}", r.choice("ABC"), r.choice(["Mask", "Balm", None]), r.choice([Decimal("9.50"), Decimal(20), Decimal(75), Decimal(100), None]))
                for k in range(12)]
    out = []
    for i in range(700):
        score = Decimal(r.randint(-9999, 9999)).scaleb(-4)
        out.append((i, *r.choice(products), r.choice([1, 3, 4, 5, 5, 5, None]), r.choice([True, True, False, None]), score, label(score),
                    r.choice(["Dry", "Oily", "Unknown"]), r.choice(["2022-01", "2022-02", "2022-04", "2022-07", None])))
    return out


def grouped(rows, *columns):
    names = [c.split()[0] for c in REVIEW.split(", ")]
    out = defaultdict(list)
    for row in rows:
        out[tuple(row[names.index(c)] for c in columns)].append(row)
    return out


class Figures:
    """Exact metrics of some reviews; each method rounds half-up."""

    def __init__(self, rows):
        rated = [x[6] for x in rows if x[6] is not None]
        self.n = len(rows)
        self.exact = {"sentiment": sum(Fraction(x[8]) for x in rows) / self.n, "rating": Fraction(sum(rated), len(rated)) if rated else None,
                      "rec": Fraction(sum(x[7] is True for x in rows), self.n), "neg": Fraction(100 * sum(x[9] == "Negative" for x in rows), self.n)}

    def __call__(self, name, scale):
        return up(self.exact[name], scale)


def up(value, scale, rounded=round_half_up):
    return None if value is None else Decimal(int(rounded(Fraction(value), scale) * 10 ** scale)).scaleb(-scale)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_star_reports(spark, reviews):
    df = spark.createDataFrame(reviews, REVIEW)
    health = star.brand_health_from(df)
    scored = {(r.brand_name, r.secondary_category): r for r in health.collect()}
    by_brand = {k: Figures(v) for k, v in grouped(reviews, "brand_name", "secondary_category").items()}
    board = [(*k, f.n, f("sentiment", 4), up(f("rec", 3) * 100, 1), f("rating", 3), scored[k].brand_health_score) for k, f in by_brand.items() if f.n >= 60]
    board.sort(key=lambda r: (-r[-1], r[0], r[1] is None, r[1] or ""))
    assert [tuple(r) for r in star.brand_leaderboard_from(health, 60, 4).collect()] == board[:4]

    ranks = []
    for category in {k[1] for k in by_brand}:
        inside = sorted((-scored[k].brand_health_score, k[0]) for k, f in by_brand.items() if k[1] == category and f.n >= 50)
        mean = up(sum(Fraction(-s) for s, _ in inside) / len(inside), 4) if inside else None
        ranks += [(brand, category, 1 + sum(s < score for s, _ in inside), mean) for score, brand in inside]
    got = star.brand_rank_in_category_from(health, 50, 2).select("brand_name", "secondary_category", "rank_in_category", "category_avg_score")
    assert rows_of(got) == sorted((r for r in ranks if r[2] <= 2), key=str)

    def tier(price):
        return TIER_ORDER[0 if price < 20 else 1 if price < 50 else 2 if price < 100 else 3]

    cells = {k: Figures(v) for k, v in grouped([(*x[:5], x[5] and tier(x[5]), *x[6:]) for x in reviews], "price_usd", "secondary_category").items() if k[0]}
    tiers = star.price_tier_sentiment_from(df)
    want = [(*k, f.n, f("sentiment", 4), f("rating", 3), f("rec", 3), f("neg", 2)) for k, f in cells.items()]
    assert rows_of(tiers) == sorted(want, key=str)
    assert rows_of(star.price_value_matrix_from(tiers)) == sorted(((*r[:5], up(r[5] * 100, 1), r[6]) for r in want), key=str)
    gap = {r.price_tier: tuple(r)[1:] for r in star.price_tier_gap_from(tiers).collect()}
    for t in {r[0] for r in want}:
        own = [r for r in want if r[0] == t]
        mean = [sum(Fraction(r[c]) for r in own) / len(own) for c in (3, 4, 5)]
        total = sum(r[2] for r in own)
        weighted = sum(r[2] * Fraction(r[6]) for r in own) / total
        assert gap[t] == (TIER_ORDER.index(t) + 1, total, up(mean[0], 4), up(mean[1], 3), up(mean[2] * 100, 1), up(weighted, 2))
    whole = {k[0]: Figures(v) for k, v in grouped([(*x[:5], x[5] and tier(x[5]), *x[6:]) for x in reviews], "price_usd").items() if k[0]}
    assert rows_of(star.price_tier_gap_weighted_from(df)) == sorted(((t, TIER_ORDER.index(t) + 1, f.n, f("sentiment", 4), f("rating", 3), up(f.exact["rec"] * 100, 1), f("neg", 2))
                                                                     for t, f in whole.items()), key=str)


def test_product_reports(spark, reviews):
    df = spark.createDataFrame(reviews, REVIEW)
    keys = ["product_id", "product_name", "brand_name", "secondary_category", "price_usd"]
    products = {k: Figures(v) for k, v in grouped(reviews, *keys).items()}
    risky = [(*k, f.n, f("rating", 2), f("sentiment", 4), up(f("rec", 3) * 100, 1), f("neg", 1)) for k, f in products.items()
             if f.n >= 55 and f("rating", 2) >= Decimal("3.8") and f("sentiment", 4) < Decimal("0.02") and f("rec", 3) < Decimal("0.6")]
    risky.sort(key=lambda r: (-r[-1], r[0]))
    assert risky and [tuple(r) for r in star.hidden_risk_products_from(df, 55, 3.8, 0.02, 0.6, 3).collect()] == risky[:3]

    radar = {tuple(r)[:4]: r for r in star.product_risk_radar_from(df, 50, 3.9, 55, 0.0, 3.7, 52).collect()}
    named = {k: Figures(v) for k, v in grouped(reviews, *keys[1:]).items()}
    assert set(radar) == {k for k, f in named.items() if f.n >= 50}
    for k, r in radar.items():
        f = named[k]
        rating, rec = f("rating", 2), up(f.exact["rec"] * 100, 1)
        flag = "HIGH RISK" if rating >= Decimal("3.9") and rec < 55 and f("sentiment", 4) < 0 else "WATCH" if rating >= Decimal("3.7") and rec < 52 else "OK"
        assert (r.n, r.avg_rating, r.avg_sentiment, r.rec_pct, r.neg_pct, r.risk_flag) == (f.n, rating, f("sentiment", 4), rec, f("neg", 1), flag)
    assert len({r.risk_flag for r in radar.values()}) == 3

    brands = {k[0]: v for k, v in grouped(reviews, "brand_name").items()}
    for r in star.recommendation_rates_from(df).collect():
        answers = [x[7] for x in brands[r.brand_name]]
        known = [a for a in answers if a is not None]
        assert (r.review_count, r.known_count) == (len(answers), len(known))
        assert r.rec_rate_strict == sum(known) / len(answers) and r.rec_rate_known == sum(known) / len(known)
    gaps = [(up((Fraction(Figures(v)("rating", 3)) - 1) / 4 - Fraction(Figures(v)("rec", 3)), 4), b) for b, v in brands.items()]
    order = sorted(gaps, key=lambda g: (-g[0], g[1]))
    got = star.rating_rec_divergence_from(df, 1, 2).select("rating_rec_gap", "brand_name", "risk_quartile").collect()
    assert [tuple(r) for r in got] == [(*g, k + 1) for k, g in enumerate(order[:2])]


def test_trend_and_skin_reports(spark, reviews):
    df = spark.createDataFrame(reviews, REVIEW)
    months = {k[0]: Figures(v) for k, v in grouped(reviews, "year_month").items() if k[0]}
    names = sorted(months)
    want = []
    for k, m in enumerate(names):
        last = [months[x].exact["sentiment"] for x in names[max(0, k - 2):k + 1]]
        f = months[m]
        want.append((m, f.n, f("sentiment", 4), f("rating", 3), f("neg", 2), up(sum(last) / len(last), 4)))
    assert rows_of(star.monthly_trend_rolling_from(df)) == want
    skins = {k[0]: Figures(v) for k, v in grouped(reviews, "skin_type").items() if k[0] != "Unknown"}
    least = min(f.n for f in skins.values()) + 1
    assert rows_of(star.skin_type_breakdown_from(df, least)) == [
        (s, f.n, f("sentiment", 4), f("rating", 3), f("neg", 2), up(f.exact["rec"] * 100, 1)) for s, f in skins.items() if f.n >= least]


def test_mention_reports(spark):
    r = random.Random(9)
    rows = []
    for i in range(300):
        score = Decimal(r.randint(-9999, 9999)).scaleb(-4)
        rows.append(("c", str(i), 1, i, r.choice(["retinol", "aha", "zinc", "rare"][:3 + (i < 4)]), f"sentence {i}", float(score), label(score).lower(),
                     r.choice(["acne", "other", None]), r.choice([datetime(2022, 1, 5), datetime(2022, 3, 9), datetime(2022, 4, 1), datetime(2022, 9, 1)])))
    df = spark.createDataFrame(rows, "community string, post_id string, sentence_no int, token_pos int, ingredient string, sentence string, sentiment_score double, "
                                     "sentiment_label string, skin_concern string, created_at timestamp")

    def totals(key):
        out = defaultdict(list)
        for x in rows:
            out[key(x)].append(x)
        return {k: (len(v), sum(Fraction(str(x[6])) for x in v) / len(v), sum(x[7] == "negative" for x in v), sum(x[7] == "positive" for x in v)) for k, v in out.items()}

    each = totals(lambda x: x[4])
    worst = sorted((k for k, t in each.items() if t[0] >= 50), key=lambda k: (each[k][1], k))
    even = round_half_even
    assert [tuple(x) for x in posts.top_mentions_from(df, 2).collect()] == [(k, each[k][0]) for k in sorted(each, key=lambda k: (-each[k][0], k))[:2]]
    assert [tuple(x) for x in posts.mention_summary_from(df, 50, 2).collect()] == [
        (k, each[k][0], up(each[k][1], 3, even), up(Fraction(100 * each[k][2], each[k][0]), 3, even)) for k in worst[:2]]
    assert [tuple(x) for x in posts.top_negative_ingredients_from(df, 50, 2).collect()] == [
        (k, each[k][0], up(each[k][1], 3), *(up(Fraction(100 * each[k][c], each[k][0]), 1) for c in (2, 3))) for k in worst[:2]]
    assert rows_of(posts.ingredient_summary_from(df, 50)) == sorted(
        (k, each[k][0], up(each[k][1], 3, even), each[k][2], each[k][3], up(Fraction(100 * each[k][2], each[k][0]), 1, even)) for k in worst)
    concern = {k: t for k, t in totals(lambda x: (x[4], x[8])).items() if t[0] >= 20}
    assert rows_of(posts.sentiment_by_concern_from(df, 20)) == sorted(((*k, t[0], up(t[1], 3), up(Fraction(100 * t[2], t[0]), 1)) for k, t in concern.items()), key=str)
    heat = {k: t for k, t in totals(lambda x: (x[4], x[8] or "other")).items() if t[0] >= 20}
    assert rows_of(posts.concern_heatmap_from(df, 20)) == sorted(((*k, t[0], t[2], up(t[1], 3, even), up(Fraction(100 * t[2], t[0]), 1, even)) for k, t in heat.items()), key=str)
    monthly = totals(lambda x: (x[4], x[9].replace(day=1)))
    want = []
    for k, m in monthly:
        last = [monthly[k, x][1] for x in sorted(b for a, b in monthly if a == k and b <= m)[-3:]]
        want.append((k, m, monthly[k, m][0], up(monthly[k, m][1], 3), up(sum(last) / len(last), 3)))
    assert rows_of(posts.ingredient_monthly_rolling_from(df)) == sorted(want, key=str)
    shown = {x.post_id: x for x in posts.post_explorer_from(df).collect()}
    assert len(shown) == 300 and all(shown[x[1]].sentiment_score == up(Fraction(str(x[6])), 3, even) and shown[x[1]].skin_concern == (x[8] or "other") for x in rows)
