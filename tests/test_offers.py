"""The offer-acceptance model: held-out accuracy on planted data, coverage on real tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from hiremart.plans.offers import held_out_quality, offer_features, predict_offer_acceptance
from hiremart.sources.tenant import sources
from tenant_builder import codes, day, write_tenant


def test_model_beats_majority_on_held_out_offers(spark, tmp_path):
    # Made-up offers for the test: fast offers (under 5 days) are accepted,
    # slow ones mostly declined, with a little label noise.
    tables = codes()
    tables["opening"] = [(1, 3, False, 1, 1, 1, 1, 2, "Full-time", None)]
    apps = []
    for i in range(600):
        days = 1 + (i * 7) % 20
        accepted = (days < 5) != (i % 23 == 0)
        status = 12 if accepted else 14
        apps.append((i, 1, i, 1, status, 701, None, day(1), None, day(1 + days),
                     day(1 + days, hour=5) if accepted else None, None))
    tables["application"] = apps
    root = write_tenant(spark, str(tmp_path / "tenant"), tables)
    quality = held_out_quality(offer_features(sources(spark, root)))
    assert quality["accuracy"] > quality["baseline"] + 0.1 and quality["auc"] > 0.85


def test_every_open_offer_gets_a_probability(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    scored = predict_offer_acceptance(spark, root)
    app = sources(spark, root).application
    open_offers = app.where("offer_released_date is not null and offer_acceptance_date is null and status_id = 11")
    assert scored.count() == open_offers.count() == scored.select("app_id").distinct().count()
    bounds = scored.agg(F.min("acceptance_probability"), F.max("acceptance_probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
