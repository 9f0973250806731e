"""Client traffic profiles and their clusters."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.plans.formats import read_proxy_log_with_headers, read_web_log
from logweave.plans.layouts import Layout
from logweave.session import written

PROFILE = ["proxy_requests", "proxy_bytes", "web_requests", "web_bytes"]


def client_profiles(proxy_lines: DataFrame, proxy: Layout, web_lines: DataFrame,
                    web: Layout) -> DataFrame:
    """Per client: requests and bytes in each log (0 where absent)."""
    p = read_proxy_log_with_headers(proxy_lines, proxy, ["client", "bytes"]) \
        .filter(F.col("client").isNotNull()).groupBy("client").agg(
            F.count(F.lit(1)).alias("proxy_requests"),
            F.coalesce(F.sum("bytes"), F.lit(0).cast("long")).alias("proxy_bytes"))
    w = read_web_log(web_lines, web, ["client", "bytes"]).groupBy("client").agg(
        F.count(F.lit(1)).alias("web_requests"),
        F.coalesce(F.sum("bytes"), F.lit(0).cast("long")).alias("web_bytes"))
    both = p.join(w, "client", "full")
    return both.select("client", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                   for c in PROFILE])


def client_traffic_clusters(proxy_lines: DataFrame, proxy: Layout, web_lines: DataFrame,
                            web: Layout, k: int = 4, seed: int = 7) -> DataFrame:
    """Clients grouped by similar traffic: k-means over log-scaled, standardised profiles.

    Output: client, cluster and the four profile measures. Training runs
    distributed in Spark ML over the per-client profile table, which is
    written first, so that each log is parsed once.
    """
    profiles = written(client_profiles(proxy_lines, proxy, web_lines, web), "client-profiles")
    logged = profiles.select("client", *PROFILE,
                             *[F.log1p(F.col(c).cast("double")).alias(f"__l_{c}") for c in PROFILE])
    assembled = VectorAssembler(inputCols=[f"__l_{c}" for c in PROFILE], outputCol="__raw") \
        .transform(logged)
    scaled = StandardScaler(inputCol="__raw", outputCol="__features", withMean=True,
                            withStd=True).fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="__features", predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select("client", F.col("cluster").cast("int"), *PROFILE)


def client_clusters(proxy_lines: DataFrame, proxy: Layout, web_lines: DataFrame, web: Layout, k: int = 4, starts: int = 8) -> DataFrame:
    """Clients in ``k`` clusters of similar log-scaled requests and bytes, measures not weighted further.

    k-means stops at the nearest local optimum, so it runs from several
    ``starts`` and the result with the smallest squared distances counts.
    Output: client, the four profile measures and cluster.
    """
    profiles = written(client_profiles(proxy_lines, proxy, web_lines, web), "client-profiles")
    logs = F.array(*(F.log1p(F.greatest(F.col(c), F.lit(0)).cast("double")) for c in PROFILE))
    features = profiles.select("*", array_to_vector(logs).alias("features"))
    models = [KMeans(k=k, seed=seed, maxIter=50, tol=1e-6, predictionCol="cluster").fit(features) for seed in range(starts)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    return best.transform(features).select("client", *PROFILE, F.col("cluster").cast("int"))
