from pyspark.sql import Observation
from pyspark.sql import functions as F

from feedloom.operators.models import fit_popularity_model, score_popularity


def test_popularity_scores_after_an_observed_query(spark):
    # Made-up posts: the token alone tells which are popular.
    rows = [(float(i % 2), ["much" if i % 2 else "little"], 0.0, 1.0, 1.0, 0.0) for i in range(20)]
    columns = "label double, tokens array<string>, is_retweet double, log_followers double, log_friends double, no_followers double"
    posts = spark.createDataFrame(rows, columns)
    seen = Observation()
    posts.observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 20}
    scored = score_popularity(fit_popularity_model(posts), posts).select("label", "score").collect()
    assert len(scored) == 20 and all((r["score"] > 0.5) == (r["label"] == 1.0) for r in scored)
