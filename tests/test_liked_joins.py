"""Tests that tables scaling with request volume are not broadcast, regardless of size estimates."""

import json

from tests.helpers import create_requests_df
from tracklake.operators.frames import create_small_dataframe
from tracklake.plans import recommendations
from tracklake.sources.tables import SCHEMAS, table_path


def test_requests_and_recommendations_are_not_broadcast(spark, tmp_path, capsys):
    requests = [
        ("/recommend", json.dumps({"liked_songs": [f"t{i % 20}"]})) for i in range(50)
    ]
    create_requests_df(spark, requests).write.parquet(
        table_path(tmp_path, "api_requests")
    )
    item_factors = [(f"t{i}", [1.0, float(i)]) for i in range(20)]
    item_factors = create_small_dataframe(spark, item_factors, SCHEMAS["item_factors"])
    item_factors.write.parquet(table_path(tmp_path, "item_factors"))
    recommendations_df = recommendations.recommend_from_liked_vector(
        spark, str(tmp_path)
    )
    assert len(recommendations_df.collect()) == 500
    recommendations_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
