"""Drivers inferred from what reviews say beside the signal wording. All reviews are made up."""

import random

from revlens.plans.cohort import FLAGS, cohort_signals_from
from revlens.plans.unstated_drivers import infer_drivers_from
from revlens.sources.tables import KEYWORD_TAXONOMY

WORDING = {"ingredient": "retinol", "authority": "dermatologist", "price": "cheap", "result": "glowing", "brand": "acme"}
CONTEXT = {"ingredient": "formula percent serum", "authority": "clinic advised visit", "price": "budget wallet discount", "result": "mirror photos weeks",
           "brand": "logo packaging loyal"}
NAMES = {"ingredient": "ingredient_driven", "authority": "authority_influenced", "price": "price_motivated", "result": "result_focused", "brand": "brand_driven"}


def test_context_tells_the_driver(spark):
    r = random.Random(1)
    filler = [f"word{chr(97 + k)}" for k in range(20)]
    rows, truth = [], {}
    for i in range(1500):
        flag = r.choice(FLAGS)
        said = [*r.sample(filler, 6), *r.sample(CONTEXT[flag].split(), 2)] + ([WORDING[flag].upper()] if i % 3 else [])
        r.shuffle(said)
        rows.append((i, 5, True, "Dry", " ".join(said)))
        truth[i] = NAMES[flag]
    rows += [(5000, 5, True, "Dry", None), (5001, 5, True, "Dry", "zz")]
    taxonomy = spark.createDataFrame([(k, "cohort_signal", f, k, p, "regex" if f == "brand" else "substring", "text") for k, (f, p) in enumerate(WORDING.items())], KEYWORD_TAXONOMY)
    reviews = spark.createDataFrame(rows, "review_id long, rating int, is_recommended boolean, skin_type string, review_text string")
    got = {x.review_id: x for x in infer_drivers_from(cohort_signals_from(reviews, taxonomy), taxonomy).collect()}
    silent, held = [i for i in range(1500) if i % 3 == 0], [i for i in range(1500) if i % 3 and i % 5 == 0]
    assert set(got) == {*silent, *held, 5000, 5001}
    assert all(got[i].stated_driver is None for i in silent) and all(got[i].stated_driver == truth[i] for i in held)
    for part in (silent, held):
        assert sum(got[i].likely_driver == truth[i] for i in part) > 0.97 * len(part)
    assert all(0.2 <= x.confidence <= 1 for x in got.values()) and got[5000].confidence < 0.4
    alone = infer_drivers_from(cohort_signals_from(reviews.filter("review_id % 3 = 0"), taxonomy), taxonomy).collect()
    assert len(alone) == 501 and all(x.likely_driver is None for x in alone)
