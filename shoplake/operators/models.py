"""Models over the shop's data: basket pairs, buyer segments, recommendations,
purchase propensity, anomaly scores and a revenue forecast.

All training runs on Spark ML's distributed estimators (k-means, ALS,
logistic and linear regression); only model parameters of fixed size
(k centres, a coefficient vector) are handled on the driver.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import sqltext as _q
from shoplake.functions.money import cents, finite
from shoplake.functions.text import label
from shoplake.functions.timeparse import parse_instant, utc_date
from shoplake.operators.ordering import dense_index
from shoplake.operators.quality import valid_clicks, valid_transactions
from shoplake.session import checkpoint_root

# Basket items handled by one pair-generating task; larger baskets are split.
PAIR_CHUNK_ITEMS = 2000
#: Baskets with more items than this, and than a hundredth of all, aren't written out as pairs.
LARGE_BASKET = 500
#: Items on each side of a table of pairs, and buyers looked at together.
TILE_ITEMS, TILE_BUYERS = 1000, 4096
PAIR_COLUMNS = ["item_a", "item_b", "users", "support_a", "support_b"]


def item_pairs_bought_together(transactions: DataFrame, min_users: int = 3,
                               chunk_items: int = PAIR_CHUNK_ITEMS, large_basket: int | None = None) -> DataFrame:
    """Unordered item pairs in the baskets of at least ``min_users`` users,
    with their supports and lift.

    Items bought by fewer than ``min_users`` users can't be in such a pair and
    are pruned first. The pairs of most baskets are written out and counted. A
    basket larger than ``chunk_items`` is hashed into chunks for that, and each
    pair of chunks is joined in its own task, so every unordered pair is still
    produced exactly once.

    Baskets of more than ``large_basket`` items (a reseller's) would give more
    pairs than all others. Their items are laid out in square tables instead,
    where a product of matrices tells how many of these buyers have each pair.
    """
    checkpoint_root(transactions.sparkSession)
    baskets = (valid_transactions(transactions)
               .where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
               .select("user_id", "item_id").distinct().checkpoint(eager=True))
    support = baskets.groupBy("item_id").agg(F.count(F.lit(1)).alias("support")).where(F.col("support") >= min_users)
    n_users = baskets.select("user_id").distinct().count()
    frequent = baskets.join(support, "item_id", "left_semi")
    if large_basket is None:
        large_basket = max(LARGE_BASKET, support.count() // 100)
    sizes = frequent.groupBy("user_id").agg(F.count(F.lit(1)).alias("_size"))
    buyers = dense_index(sizes.where(F.col("_size") > large_basket), "user_id", "_buyer")
    of_large = frequent.join(buyers, "user_id").groupBy("item_id").agg(F.collect_list("_buyer").alias("buyers"))
    # Items of large baskets have numbers from 0, others negative ones.
    items = (support.join(dense_index(support, "item_id", "_i"), "item_id").join(of_large, "item_id", "left")
             .select("item_id", "support", "buyers", F.when(F.col("buyers").isNull(), -1 - F.col("_i")).otherwise(F.col("_i")).alias("no"))
             .checkpoint(eager=True))
    laid_out = items.where("no >= 0")
    n_buyers, tiles = buyers.count(), 1 + laid_out.count() // TILE_ITEMS

    chunks = sizes.where(F.col("_size") <= large_basket).select(
        "user_id", F.ceil(F.col("_size") / F.lit(chunk_items)).cast("int").alias("_chunks"))
    rows = frequent.join(chunks, "user_id").join(items.select("item_id", "no"), "item_id").withColumn(
        "_chunk", F.pmod(F.xxhash64("no"), F.col("_chunks")).cast("int"))
    left = rows.select("user_id", F.col("no").alias("_l"), F.col("_chunk").alias("_ca"),
                       F.explode(F.sequence(F.col("_chunk"), F.col("_chunks") - 1)).alias("_cb"))
    right = rows.select("user_id", F.col("no").alias("_r"), F.col("_chunk").alias("_cb"),
                        F.explode(F.sequence(F.lit(0), F.col("_chunk"))).alias("_ca"))
    counted = (left.join(right, ["user_id", "_ca", "_cb"])
               .where((F.col("_ca") < F.col("_cb")) | (F.col("_l") < F.col("_r")))
               .groupBy(F.least("_l", "_r").alias("a"), F.greatest("_l", "_r").alias("b")).agg(F.count(F.lit(1)).alias("users")))

    a, b = (items.select(F.col("no").alias(x), F.col("item_id").alias(f"item_{x}"), F.col("support").alias(f"support_{x}")) for x in "ab")
    plain = counted.where((F.col("a") < 0) & (F.col("users") >= min_users)).join(a, "a").join(b, "b").select(PAIR_COLUMNS)

    # Each pair of tiles is a table; the pairs counted so far are added to it.
    side = {x: F.col(x) % tiles for x in "ab"}
    turned = side["a"] > side["b"]
    added = counted.where("a >= 0").select(
        F.least(*side.values()).alias("ta"), F.greatest(*side.values()).alias("tb"),
        F.when(turned, F.col("b")).otherwise(F.col("a")).alias("a"), F.when(turned, F.col("a")).otherwise(F.col("b")).alias("b"), "users")
    own = F.col("no") % tiles
    tabled = laid_out.select("*", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("_t")).select(
        F.least(own, "_t").alias("ta"), F.greatest(own, "_t").alias("tb"), "no", "item_id", "support", "buyers")

    def pairs_of_tiles(key: tuple, pairs: pa.Table, met: pa.Table) -> pa.Table:
        met = met.sort_by("no").combine_chunks()
        no, bought = met.column("no").to_numpy(), met.column("buyers").combine_chunks()
        sides = [np.flatnonzero(no % tiles == t.as_py()) for t in key]
        item, buyer = np.repeat(np.arange(len(no)), bought.value_lengths().to_numpy()), bought.flatten().to_numpy()
        users = np.zeros((len(sides[0]), len(sides[1])), np.int64)
        for first in range(0, n_buyers, TILE_BUYERS):
            now = (buyer >= first) & (buyer < first + TILE_BUYERS)
            has = np.zeros((len(no), min(TILE_BUYERS, n_buyers - first)), np.float32)
            has[item[now], buyer[now] - first] = 1
            users += (has[sides[0]] @ has[sides[1]].T).astype(np.int64)
        places = [np.searchsorted(no[s], pairs.column(x).to_numpy()) for s, x in zip(sides, "ab")]
        users[places[0], places[1]] += pairs.column("users").to_numpy()
        if key[0] == key[1]:
            users = np.triu(users, 1)
        found = np.nonzero(users >= min_users)
        ends = [met.select(["item_id", "support"]).take(pa.array(s[f])) for s, f in zip(sides, found)]
        return pa.table([ends[0][0], ends[1][0], pa.array(users[found]), ends[0][1], ends[1][1]], names=PAIR_COLUMNS)

    tables = added.groupBy("ta", "tb").cogroup(tabled.groupBy("ta", "tb")).applyInArrow(
        pairs_of_tiles, "item_a string, item_b string, users long, support_a long, support_b long")
    pairs, ordered = plain.unionAll(tables), F.col("item_a") < F.col("item_b")
    return pairs.select(
        F.least("item_a", "item_b").alias("item_a"), F.greatest("item_a", "item_b").alias("item_b"), "users",
        F.when(ordered, F.col("support_a")).otherwise(F.col("support_b")).alias("support_a"),
        F.when(ordered, F.col("support_b")).otherwise(F.col("support_a")).alias("support_b"),
        (F.col("users") * F.lit(float(n_users)) / (F.col("support_a") * F.col("support_b"))).alias("lift"))


def buyer_features(clicks: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per user with a valid click or transaction: x1 = ln(1 + clicks),
    x2 = ln(1 + transactions), x3 = ln(1 + revenue of finite totals in cents)."""
    c = valid_clicks(clicks).groupBy("user_id").agg(F.count(F.lit(1)).alias("_c"))
    t = (valid_transactions(transactions).where(F.col("user_id").isNotNull())
         .groupBy("user_id").agg(F.count(F.lit(1)).alias("_t"), F.sum(cents("total")).alias("_cents")))
    joined = c.join(t, "user_id", "full")
    return joined.select(
        "user_id",
        F.log1p(F.coalesce("_c", F.lit(0)).cast("double")).alias("x1"),
        F.log1p(F.coalesce("_t", F.lit(0)).cast("double")).alias("x2"),
        F.log1p(F.coalesce(F.col("_cents") / F.lit(100.0), F.lit(0.0))).alias("x3"),
    )


def _distances(centres: list[tuple[float, float, float]]) -> list:
    return [sum((F.col(f"x{j + 1}") - F.lit(c[j])) ** 2 for j in range(3)) for c in centres]


def _nearest(centres: list[tuple[float, float, float]]):
    dist = _distances(centres)
    best = F.lit(0)
    best_d = dist[0]
    for i in range(1, len(dist)):
        best = F.when(dist[i] < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, dist[i])
    return best


def user_segments(clicks: DataFrame, transactions: DataFrame, k: int = 4, seed: int = 11,
                  max_polish: int = 1000) -> DataFrame:
    """Cluster users into ``k`` behaviour segments with k-means.

    Spark ML's k-means (k-means|| seeding, Lloyd iterations) gives the start;
    Lloyd steps then continue as plain aggregates until no user changes
    segment, so the result is a fixed point: each centre is the mean of its
    members and every user is nearest to its own centre. An emptied segment
    starts again at the user farthest from its centre. Segments that still
    change after ``max_polish`` steps raise an error.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    checkpoint_root(clicks.sparkSession)
    feats = buyer_features(clicks, transactions).checkpoint(eager=True)
    vec = VectorAssembler(inputCols=["x1", "x2", "x3"], outputCol="features").transform(feats)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.0).fit(vec)
    centres = [tuple(float(v) for v in c) for c in model.clusterCenters()]
    assigned = feats.withColumn("segment", _nearest(centres)).checkpoint(eager=True)
    for _ in range(max_polish):
        means = assigned.groupBy("segment").agg(*[F.avg(f"x{j}").alias(f"c{j}") for j in (1, 2, 3)]).collect()
        by_seg = {r["segment"]: (r["c1"], r["c2"], r["c3"]) for r in means}
        centres = [by_seg.get(i, centres[i]) for i in range(len(centres))]
        if empty := [i for i in range(len(centres)) if i not in by_seg]:
            away = F.least(*_distances(centres), F.lit(float("inf")))
            far = assigned.withColumn("_away", away).where("_away > 0").orderBy(F.desc("_away"), "user_id").first()
            if far:
                centres[empty[0]] = (far.x1, far.x2, far.x3)
        moved = assigned.withColumn("_new", _nearest(centres))
        changed = moved.where(F.col("_new") != F.col("segment")).count()
        if changed == 0:
            break
        assigned = moved.select("user_id", "x1", "x2", "x3", F.col("_new").alias("segment")).checkpoint(eager=True)
    else:
        raise RuntimeError(f"user segments still change after {max_polish} steps")
    centre_rows = assigned.sparkSession.createDataFrame(
        [(i, *c) for i, c in enumerate(centres)], "segment int, c1 double, c2 double, c3 double")
    return (assigned.join(F.broadcast(centre_rows), "segment")
            .select("user_id", "x1", "x2", "x3", F.col("segment").cast("int"), "c1", "c2", "c3"))


#: Distinct items that most buyers don't exceed.
FEW_ITEMS = 20


def item_recommendations(transactions: DataFrame, top: int = 10, rank: int = 16,
                         seed: int = 5) -> DataFrame:
    """Top items per user from implicit purchase feedback with ALS.

    Confidence is the number of valid purchases of an item by the user. String
    ids are mapped to dense ints with :func:`dense_index` (no driver-side
    dictionary); items the user already bought are not recommended.
    """
    from pyspark.ml.recommendation import ALS

    bought = (valid_transactions(transactions)
              .where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
              .groupBy("user_id", "item_id").agg(F.count(F.lit(1)).cast("float").alias("rating")))
    users = dense_index(bought, "user_id", "u")
    items = dense_index(bought, "item_id", "i")
    ratings = bought.join(users, "user_id").join(items, "item_id").checkpoint(eager=True)  # read many times
    als = ALS(rank=rank, implicitPrefs=True, userCol="u", itemCol="i", ratingCol="rating",
              coldStartStrategy="drop", seed=seed, maxIter=10, regParam=0.05)
    model = als.fit(ratings)
    # What a user already bought goes before the ranking, so a list must be longer by that many items.
    # Users with up to 20, 40, 80 and so on get lists of their own length, not of that of the largest buyer.
    counts = ratings.groupBy("u").agg(F.count(F.lit(1)).alias("n"))
    doubled = F.greatest(F.lit(0), F.ceil(F.log2(F.col("n") / FEW_ITEMS))).cast("int")
    most = {0: 0} | {r.d: r.most for r in counts.groupBy(doubled.alias("d")).agg(F.max("n").alias("most")).collect()}
    lists = [model.recommendForUserSubset(counts.where(doubled == d), top + (most[d] if d else FEW_ITEMS)) for d in sorted(most)]
    recs = reduce(DataFrame.unionAll, lists)
    recs = recs.select("u", F.posexplode("recommendations").alias("_p", "_r"))
    recs = recs.select("u", F.col("_r.i").alias("i"), F.col("_r.rating").alias("score"))
    recs = recs.join(ratings.select("u", "i"), ["u", "i"], "left_anti")
    w = Window.partitionBy("u").orderBy(F.desc("score"), F.asc("i"))
    top_recs = recs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return (top_recs.join(users, "u").join(items, "i")
            .select("user_id", F.col("rank").cast("int"), "item_id", F.col("score").cast("double")))


def session_features(clicks: DataFrame, early_minutes: int = 5) -> DataFrame:
    """Per session: features of its first ``early_minutes`` (clicks, distinct
    pages, views, carts, checkout-page hits, span) and whether it purchased."""
    from shoplake.operators.sequences import distinct_parsed_clicks, sessionize
    from shoplake.functions.text import normalize_page
    tagged = sessionize(distinct_parsed_clicks(clicks))
    early = (F.unix_micros("instant") - F.unix_micros("session_start")) < F.lit(early_minutes * 60_000_000)
    a = label("action")
    early_non_buy = early & (a != "purchase")
    return tagged.groupBy("user_id", "session_start").agg(
        F.count(F.when(early_non_buy, 1)).cast("double").alias("early_clicks"),
        F.count_distinct(F.when(early_non_buy, normalize_page("page"))).cast("double").alias("early_pages"),
        F.count(F.when(early_non_buy & a.isin("view", "page_view"), 1)).cast("double").alias("early_views"),
        F.count(F.when(early_non_buy & (a == "add_to_cart"), 1)).cast("double").alias("early_carts"),
        F.count(F.when(early_non_buy & normalize_page("page").isin("/cart", "/checkout"), 1))
        .cast("double").alias("early_checkout"),
        F.coalesce(F.max(a == "purchase"), F.lit(False)).alias("purchased"),
    )


def purchase_propensity(clicks: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Each session's chance of ending in a purchase, from its early clicks.

    A logistic regression is trained on the earlier sessions (those starting
    before the ``train_share`` quantile of session start times) and scores
    every session; ``held_out`` marks the sessions it was not trained on.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    names = ["early_clicks", "early_pages", "early_views", "early_carts", "early_checkout"]
    checkpoint_root(clicks.sparkSession)
    # Sessions are built once, not again for the cutoff, the training and the scores.
    feats = session_features(clicks).withColumn("label", F.col("purchased").cast("double")).checkpoint(eager=True)
    cutoff = feats.select(F.unix_micros("session_start").cast("double").alias("t")).approxQuantile(
        "t", [train_share], 0.001)
    cut = cutoff[0] if cutoff else float("inf")
    vec = VectorAssembler(inputCols=names, outputCol="features").transform(feats)
    train = vec.where(F.unix_micros("session_start") < F.lit(cut))
    model = LogisticRegression(maxIter=50, regParam=0.01).fit(train)
    scored = model.transform(vec)
    return scored.select(
        "user_id", "session_start", "purchased",
        vector_to_array("probability")[1].alias("probability"),
        (F.unix_micros("session_start") >= F.lit(cut)).alias("held_out"))


def transaction_anomaly_scores(transactions: DataFrame, threshold: float = 20.0) -> DataFrame:
    """Score valid and invalid transactions by how unusual they are within
    their category: robust z-scores (distance from the category median in
    units of its median absolute deviation) of unit price, quantity and the
    total-versus-price-times-quantity gap, plus the rarity of the payment type
    in the category. Medians are approximate quantiles (bounded memory)."""
    landed = F.col("landed_on") if "landed_on" in transactions.columns else F.lit(None).cast("date")
    tx = (transactions.where(F.col("transaction_id").isNotNull())
          .select("transaction_id", "user_id", label("item_category").alias("category"),
                  "price", "quantity", "total", label("payment_type").alias("payment"),
                  landed.alias("landed_on"))
          # Joins never match NULL; transactions without a category are a category of their own.
          .withColumn("_c", F.coalesce("category", F.lit(""))).withColumn("_p", F.coalesce("payment", F.lit(""))))
    tx = tx.withColumn("_gap", F.when(finite("total") & F.col("price").isNotNull() & F.col("quantity").isNotNull(),
                                      F.abs(F.col("total") - F.col("price") * F.col("quantity"))
                                      / F.greatest(F.abs(F.col("price") * F.col("quantity")), F.lit(0.01))))
    med = tx.groupBy("_c").agg(
        F.percentile_approx("price", 0.5, 1000).alias("_mp"),
        F.percentile_approx(F.col("quantity").cast("double"), 0.5, 1000).alias("_mq"))
    dev = tx.join(med, "_c", "left").groupBy("_c").agg(
        F.percentile_approx(F.abs(F.col("price") - F.col("_mp")), 0.5, 1000).alias("_dp"),
        F.percentile_approx(F.abs(F.col("quantity") - F.col("_mq")), 0.5, 1000).alias("_dq"))
    pay = tx.groupBy("_c", "_p").agg(F.count(F.lit(1)).alias("_np"))
    per_cat = tx.groupBy("_c").agg(F.count(F.lit(1)).alias("_nc"))
    scored = (tx.join(med, "_c", "left").join(dev, "_c", "left")
              .join(pay, ["_c", "_p"], "left").join(per_cat, "_c", "left"))
    z_price = F.abs(F.col("price") - F.col("_mp")) / F.greatest(F.col("_dp") * 1.4826, F.lit(0.01))
    z_qty = F.abs(F.col("quantity") - F.col("_mq")) / F.greatest(F.col("_dq") * 1.4826, F.lit(0.5))
    rarity = -F.log10(F.col("_np") / F.col("_nc"))
    gap = F.coalesce(F.col("_gap") * 20, F.lit(10.0))
    score = (F.coalesce(z_price, F.lit(10.0)) + F.coalesce(z_qty, F.lit(10.0)) + gap
             + F.coalesce(rarity, F.lit(0.0)))
    return scored.select("transaction_id", "user_id", "category", "price", "quantity", "total", "payment",
                         "landed_on", score.alias("score"), (score >= threshold).alias("flagged"))


def revenue_forecast(transactions: DataFrame, horizon: int = 14) -> DataFrame:
    """Forecast daily revenue for the ``horizon`` days after the last day of
    history: a linear trend plus day-of-week effects fitted by least squares
    (Spark ML linear regression) on the daily revenue series."""
    from pyspark.ml.feature import OneHotEncoder, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    daily = (valid_transactions(transactions).withColumn("_d", utc_date(parse_instant("created_at")))
             .where(F.col("_d").isNotNull())
             .groupBy("_d").agg((F.sum(cents("total")) / F.lit(100.0)).alias("revenue")))
    bounds = daily.agg(F.min("_d").alias("lo"), F.max("_d").alias("hi")).first()
    spark = transactions.sparkSession
    if bounds["lo"] is None:
        return spark.createDataFrame([], "forecast_date date, revenue double, lower double, upper double")
    lo = bounds["lo"]

    def design(df):
        return df.withColumn("t", F.datediff("_d", F.lit(lo)).cast("double")).withColumn(
            "dow", (F.dayofweek("_d") - 1).cast("double"))

    hist = design(daily.withColumn("revenue", F.coalesce("revenue", F.lit(0.0))))
    enc = OneHotEncoder(inputCols=["dow"], outputCols=["dow_vec"], dropLast=True).fit(hist)
    asm = VectorAssembler(inputCols=["t", "dow_vec"], outputCol="features")
    train = asm.transform(enc.transform(hist))
    model = LinearRegression(labelCol="revenue", regParam=0.0).fit(train)
    rmse = model.summary.rootMeanSquaredError
    future = spark.range(1, horizon + 1).select(F.date_add(F.lit(bounds["hi"]), F.col("id").cast("int")).alias("_d"))
    pred = model.transform(asm.transform(enc.transform(design(future))))
    return pred.select(F.col("_d").alias("forecast_date"), F.col("prediction").alias("revenue"),
                       (F.col("prediction") - F.lit(1.96 * rmse)).alias("lower"),
                       (F.col("prediction") + F.lit(1.96 * rmse)).alias("upper"))


# Check SQL (DuckDB dialect) for the basket pairs, by a plain self-join.
ITEM_PAIRS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (
  SELECT DISTINCT user_id, item_id FROM shop_transactions
  WHERE {_q.TRANSACTIONS_RULE} AND user_id IS NOT NULL AND item_id IS NOT NULL
), s AS (SELECT item_id, count(*) AS support FROM b GROUP BY 1),
n AS (SELECT count(DISTINCT user_id) AS users FROM b),
p AS (
  SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS users
  FROM b x JOIN b y ON x.user_id = y.user_id AND x.item_id < y.item_id
  GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT p.item_a, p.item_b, p.users, sa.support AS support_a, sb.support AS support_b,
       p.users * CAST(n.users AS DOUBLE) / (sa.support * sb.support) AS lift
FROM p JOIN s sa ON sa.item_id = p.item_a JOIN s sb ON sb.item_id = p.item_b, n
"""
