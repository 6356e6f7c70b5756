"""Tests for the shuffle behaviour of neighbourhood model predictions."""

import re
from dataclasses import replace

from halfstar.models import neighbourhood
from halfstar.sources.scratch import checkpointed
from halfstar.sources.tables import usable_ratings


def test_predict_does_not_shuffle_one_row_per_neighbour(
    spark, odd_dir, monkeypatch, capsys
):
    ratings = usable_ratings(spark, odd_dir)
    model = neighbourhood.fit(ratings, min_common=1)
    model = replace(model, neighbours=checkpointed(model.neighbours).frame)

    def explain_and_checkpoint(df):
        df.explain("formatted")
        return checkpointed(df)

    monkeypatch.setattr(neighbourhood, "checkpointed", explain_and_checkpoint)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert model.predict(ratings).where("n_used > 0").count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert shuffle_inputs and not any(
        "user_id" in cols and "similarity" in cols for cols in shuffle_inputs
    )
