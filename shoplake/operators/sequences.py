"""Per-user click sequences: previous click, sessions, page flow and PageRank.

Ordering a user's clicks is the one place where a per-key window seems
natural, but a crawler can hold a tenth of all clicks, and a window
partitioned by user sorts all of them in one task. Here the window is
partitioned by (user, time bucket) instead: each bucket is ordered on its
own, and the only facts that cross a bucket boundary (the last click of the
previous non-empty bucket, the latest session start so far) are carried
through a small per-(user, bucket) summary, one row per active minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.datasets import CLICKS
from shoplake.functions import sqltext as _q
from shoplake.functions.text import label, normalize_page
from shoplake.functions.timeparse import parse_instant

BUCKET_SECONDS = 60
SESSION_GAP_SECONDS = 30 * 60


def _bucket(time_col: str, seconds: int):
    return F.floor(F.unix_micros(time_col) / F.lit(seconds * 1_000_000)).cast("long")


def with_previous(df: DataFrame, key: str, time_col: str, tiebreak: list[str], carry: list[str],
                  bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``prev_<c>`` for ``time_col`` and each ``carry`` column: the values
    of the previous row of the same ``key`` in (time, *tiebreak) order."""
    cols = [time_col] + [c for c in carry if c != time_col]
    order = [F.col(time_col)] + [F.col(c) for c in tiebreak]
    rows = df if "_bucket" in df.columns else df.withColumn("_bucket", _bucket(time_col, bucket_seconds))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(*order)
    rows = rows.select("*", *[F.lag(c).over(in_bucket).alias(f"_lag_{c}") for c in cols],
                       F.row_number().over(in_bucket).alias("_pos"))
    sort_fields = [time_col] + [c for c in tiebreak if c != time_col]
    last_fields = list(dict.fromkeys(sort_fields + cols))
    summary = rows.groupBy(key, "_bucket").agg(
        F.max(F.struct(*[F.col(c) for c in last_fields])).alias("_last"))
    across = Window.partitionBy(key).orderBy("_bucket")
    summary = summary.select(key, "_bucket", F.lag("_last").over(across).alias("_prev_last"))
    joined = rows.join(summary, [key, "_bucket"])
    first = F.col("_pos") == 1
    return joined.select(
        *[c for c in df.columns if c != "_bucket"],
        *[F.when(first, F.col(f"_prev_last.{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}")
          for c in cols],
    )


def distinct_parsed_clicks(clicks: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Valid clicks with a parseable time, each distinct click content once,
    with their time bucket.

    The rows are hash-partitioned by (user, bucket) before the distinct step;
    that one shuffle serves the distinct and the per-(user, bucket) windows
    that follow, and spreads a hot user over its active minutes.
    """
    rows = (clicks.where(CLICKS.keeps()).select(*CLICKS.columns)
            .withColumn("instant", parse_instant("ts", need_zone=True)).where(F.col("instant").isNotNull())
            .withColumn("_bucket", _bucket("instant", bucket_seconds)))
    return rows.repartition("user_id", "_bucket").distinct()


def sessionize(rows: DataFrame, key: str = "user_id", time_col: str = "instant",
               gap_seconds: int = SESSION_GAP_SECONDS, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Tag each row with ``session_start``: the time of the first row of its
    session, where a session ends when the next row is ``gap_seconds`` or more later.

    One window pass over (key, bucket) finds the session starts inside each
    bucket, except for the bucket's first row, whose predecessor lies in an
    earlier bucket. A per-(key, bucket) summary (first and last time, latest
    inner start) is then ordered per key, one row per active bucket, to decide
    whether each bucket's first row starts a session and which session is
    still open when the bucket begins. Joining the summary back gives every
    row its session start.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    micros = F.unix_micros(time_col)
    bucketed = rows if "_bucket" in rows.columns else rows.withColumn("_bucket", _bucket(time_col, bucket_seconds))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(time_col)
    prev = F.lag(micros).over(in_bucket)
    marked = bucketed.withColumn(
        "_inner_start", F.when(prev.isNotNull() & (micros - prev >= gap), F.col(time_col)))
    # A range frame: rows at the same instant see each other's starts, whatever their order.
    upto = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    marked = marked.withColumn("_open", F.max("_inner_start").over(upto))
    summary = marked.groupBy(key, "_bucket").agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last"),
        F.max("_inner_start").alias("_inner_last"))
    across = Window.partitionBy(key).orderBy("_bucket")
    prev_last = F.lag("_last").over(across)
    summary = summary.withColumn(
        "_first_starts",
        prev_last.isNull() | (F.unix_micros("_first") - F.unix_micros(prev_last) >= gap))
    summary = summary.withColumn(
        "_bucket_last_start", F.coalesce("_inner_last", F.when(F.col("_first_starts"), F.col("_first"))))
    summary = summary.withColumn(
        "_carried", F.max("_bucket_last_start").over(across.rowsBetween(Window.unboundedPreceding, -1)))
    summary = summary.select(
        key, "_bucket",
        F.when(F.col("_first_starts"), F.col("_first")).otherwise(F.col("_carried")).alias("_entry"))
    return (marked.join(summary, [key, "_bucket"])
            .withColumn("session_start", F.coalesce("_open", "_entry"))
            .drop("_inner_start", "_open", "_entry", "_bucket"))


def sessionize_clicks(clicks: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per user session: start, end, clicks, distinct pages, purchased."""
    tagged = sessionize(distinct_parsed_clicks(clicks), gap_seconds=gap_seconds)
    return tagged.groupBy("user_id", "session_start").agg(
        F.max("instant").alias("session_end"),
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("page").alias("pages"),
        F.max(label("action") == "purchase").alias("purchased"),
    ).select("user_id", "session_start", "session_end", "clicks", "pages",
             F.coalesce("purchased", F.lit(False)).alias("purchased"))


def page_moves(clicks: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each move from a user's click to their next one less than the gap later."""
    rows = (distinct_parsed_clicks(clicks).where(F.col("page").isNotNull())
            .select("user_id", "event_id", "instant", "_bucket", normalize_page("page").alias("npage")))
    prev = with_previous(rows, "user_id", "instant", ["event_id", "npage"], ["npage"])
    close = (F.unix_micros("instant") - F.unix_micros("prev_instant")) < F.lit(gap_seconds * 1_000_000)
    return prev.where(F.col("prev_instant").isNotNull() & close).select(
        "user_id", F.col("prev_npage").alias("from_page"), F.col("npage").alias("to_page"))


def page_transitions(clicks: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """The page-flow matrix: moves and distinct users per (from_page, to_page)."""
    return page_moves(clicks, gap_seconds).groupBy("from_page", "to_page").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("user_id").alias("users"))


def page_rank(transitions: DataFrame, damping: float = 0.85, tol: float = 1e-9,
              max_iter: int = 1000) -> DataFrame:
    """PageRank over a weighted edge list (from_page, to_page, transitions).

    Scores that still change by ``tol`` or more after ``max_iter`` steps raise an error.

    Power iteration as Spark joins and aggregates: each step spreads every
    page's score along its out-edges in proportion to their weight, spreads
    the score of pages without out-edges (the dangling mass) evenly over all
    pages, and adds the teleport share. Each step's scores are written as a
    table in the shared work folder and read back, which cuts the lineage and
    gives the next step fresh size statistics, and one aggregate over them
    returns two numbers to the driver: the largest relative change (the
    stopping test) and the next dangling mass.
    """
    from shoplake.session import checkpoint_root, work_dir
    spark = transitions.sparkSession
    checkpoint_root(spark)
    steps_dir = work_dir(spark, "page_rank")
    weights = (transitions.select("from_page", "to_page", F.col("transitions").cast("double").alias("w"))
               .checkpoint(eager=True))
    out = weights.groupBy("from_page").agg(F.sum("w").alias("_out"))
    edges = (weights.join(out, "from_page")
             .select("from_page", "to_page", (F.col("w") / F.col("_out")).alias("p"))
             .checkpoint(eager=True))
    nodes = (edges.select(F.col("from_page").alias("page"))
             .union(edges.select(F.col("to_page").alias("page"))).distinct())
    has_out = out.select(F.col("from_page").alias("page"), F.lit(True).alias("has_out"))
    nodes = nodes.join(has_out, "page", "left").select(
        "page", F.coalesce("has_out", F.lit(False)).alias("has_out")).checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.select("page", F.lit(0.0).alias("score"))
    teleport = (1.0 - damping) / n
    # Start from each page's share of incoming moves, which for navigation data is
    # already close to the stationary share, so fewer steps are needed.
    incoming = weights.groupBy(F.col("to_page").alias("page")).agg(F.sum("w").alias("_w"))
    total = incoming.agg(F.sum("_w")).first()[0] or 0.0
    ranks = (nodes.join(incoming, "page", "left")
             .select("page", "has_out", ((F.coalesce("_w", F.lit(0.0)) + 1.0) / F.lit(total + n)).alias("score"))
             .checkpoint(eager=True))
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("score")).first()[0] or 0.0
    for step in range(max_iter):
        spread = (ranks.join(edges, ranks.page == edges.from_page)
                  .groupBy("to_page").agg(F.sum(F.col("score") * F.col("p")).alias("_in")))
        previous = ranks.select("page", F.col("score").alias("_old"))
        new = (nodes.join(spread, nodes.page == spread.to_page, "left").join(previous, "page")
               .select("page", "has_out", "_old",
                       (F.lit(teleport) + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + F.lit(dangling / n)))
                       .alias("score")))
        new.write.mode("overwrite").parquet(f"{steps_dir}/step={step}")
        new = spark.read.parquet(f"{steps_dir}/step={step}")
        stats = new.agg(
            F.max(F.abs(F.col("score") - F.col("_old")) / F.col("_old")).alias("delta"),
            F.sum(F.when(~F.col("has_out"), F.col("score"))).alias("dangling"),
        ).first()
        ranks, dangling = new.drop("_old"), stats["dangling"] or 0.0
        if stats["delta"] is not None and stats["delta"] < tol:
            return ranks.select("page", "score")
    raise RuntimeError(f"page scores still change after {max_iter} steps")


def page_rank_of_pages(clicks: DataFrame) -> DataFrame:
    """Pages ranked by their stationary share of user navigation."""
    return page_rank(page_transitions(clicks))


_DISTINCT_PARSED = f"""(SELECT *, {_q.zoned_instant('ts')} AS instant FROM
  (SELECT DISTINCT {_q.CLICKS_COLUMNS} FROM clickstream WHERE {_q.CLICKS_RULE})
  WHERE {_q.zoned_instant('ts')} IS NOT NULL)"""

SESSIONIZE_CLICKS_SQL = f"""
WITH r AS (
  SELECT *, lag(instant) OVER (PARTITION BY user_id ORDER BY instant) AS prev FROM {_DISTINCT_PARSED}
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(instant) - epoch_us(prev) >= 1800000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY instant ROWS UNBOUNDED PRECEDING) AS sn
  FROM r
)
SELECT user_id, min(instant) AS session_start, max(instant) AS session_end, count(*) AS clicks,
       count(DISTINCT page) AS pages, coalesce(bool_or({_q.label('action')} = 'purchase'), false) AS purchased
FROM s GROUP BY user_id, sn
"""

PAGE_TRANSITIONS_SQL = f"""
WITH r AS (
  SELECT user_id, event_id, instant, {_q.page('page')} AS npage FROM {_DISTINCT_PARSED} WHERE page IS NOT NULL
), m AS (
  SELECT user_id, npage AS to_page, instant,
         lag(npage) OVER w AS from_page, lag(instant) OVER w AS prev
  FROM r WINDOW w AS (PARTITION BY user_id ORDER BY instant, event_id, npage)
)
SELECT from_page, to_page, count(*) AS transitions, count(DISTINCT user_id) AS users
FROM m WHERE prev IS NOT NULL AND epoch_us(instant) - epoch_us(prev) < 1800000000
GROUP BY 1, 2
"""


def sessions_by_channel(clicks: DataFrame, users: DataFrame) -> DataFrame:
    """Sessions, average length, average clicks and purchase rate per signup
    channel of the user's current profile (NULL channel for users without a
    valid profile). Sessions are folded per user before the profile join, so
    a crawler's thousands of sessions become one row."""
    from shoplake.operators.reports import latest_valid_users
    sessions = sessionize_clicks(clicks)
    per_user = sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_sessions"),
        (F.sum(F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(1e6)).alias("_seconds"),
        F.sum("clicks").alias("_clicks"),
        F.count(F.when(F.col("purchased"), 1)).alias("_bought"))
    channels = latest_valid_users(users).select("user_id", label("signup_channel").alias("channel"))
    joined = per_user.join(channels, "user_id", "left")
    return joined.groupBy("channel").agg(
        F.sum("_sessions").cast("long").alias("sessions"),
        (F.sum("_seconds") / F.sum("_sessions")).alias("avg_session_seconds"),
        (F.sum("_clicks") / F.sum("_sessions")).alias("avg_clicks"),
        (F.sum("_bought") / F.sum("_sessions")).alias("purchase_rate"),
    )


SESSIONS_BY_CHANNEL_SQL = f"""
WITH s AS ({SESSIONIZE_CLICKS_SQL}),
p AS (
  SELECT user_id, {_q.label('signup_channel')} AS channel FROM shop_users WHERE {_q.USERS_RULE}
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY landed_on DESC, source_file DESC, line_no DESC) = 1
)
SELECT p.channel, count(*) AS sessions,
       avg(epoch(s.session_end) - epoch(s.session_start)) AS avg_session_seconds,
       avg(s.clicks) AS avg_clicks,
       avg(CASE WHEN s.purchased THEN 1.0 ELSE 0.0 END) AS purchase_rate
FROM s LEFT JOIN p ON s.user_id = p.user_id
GROUP BY 1
"""
