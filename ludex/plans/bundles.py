"""Bundles and libraries: contents, ownership, retirement, linked groups,
personal bundle ranking and games often owned together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators.components import connected_components
from ludex.operators.pairs import pairs_to_group
from ludex.operators.topk import top_k_per_group
from ludex.plans.ratings import BUILD_RATINGS_SQL, build_ratings_job
from ludex.session import reliable_checkpoint
from ludex.sources.store import Store

TOP_K = 10
#: Rows that one task groups or ranks, about.
ROWS_PER_TASK = 1_000_000


def bundle_members(bundles: DataFrame, bundle_game: DataFrame) -> DataFrame:
    """Distinct (bundle_id, game_id) for bundles listed in ``bundles``."""
    return (bundle_game.select("bundle_id", "game_id").distinct()
            .join(bundles.select("bundle_id"), "bundle_id", "left_semi"))


def bundle_contents(bundles: DataFrame, bundle_game: DataFrame, games: DataFrame) -> DataFrame:
    """Each bundle's catalogue games, their list total and the bundle's saving."""
    prices = games.groupBy("game_id").agg(F.min("price").alias("price"))
    members = (bundle_game.select("bundle_id", "game_id").distinct()
               .join(prices.withColumn("known", F.lit(True)), "game_id", "left"))
    per_bundle = members.groupBy("bundle_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("known"), F.col("game_id")))).alias("games"),
        F.sum("price").alias("list_total"),
        F.count(F.when(F.col("known").isNull(), 1)).alias("unknown_games"))
    out = bundles.select("bundle_id", "bundle_final_price").join(per_bundle, "bundle_id", "left")
    return out.select(
        "bundle_id",
        F.coalesce(F.col("games"), F.array().cast("array<string>")).alias("games"),
        F.col("list_total").cast("decimal(17,2)").alias("list_total"),
        "bundle_final_price",
        (F.col("list_total") - F.col("bundle_final_price")).cast("decimal(18,2)").alias("savings"),
        F.coalesce(F.col("unknown_games"), F.lit(0)).cast("long").alias("unknown_games"))


def bundle_ownership(play: DataFrame, bundle_game: DataFrame, bundles: DataFrame) -> DataFrame:
    """How many of each bundle's games a user already owns."""
    owned = play.select("user_id", "game_id").distinct()
    members = bundle_members(bundles, bundle_game)
    sizes = members.groupBy("bundle_id").agg(F.count("*").alias("size"))
    counts = (owned.join(members, "game_id").groupBy("user_id", "bundle_id")
              .agg(F.count("*").alias("owned")))
    return counts.join(sizes, "bundle_id").select(
        "user_id", "bundle_id", "owned", "size",
        (F.col("owned") / F.col("size")).alias("share"))


def retire_bundles(bundles: DataFrame, bundle_game: DataFrame, game_ids: DataFrame) -> DataFrame:
    """Bundles that hold any of the given games, with how many of them."""
    deleted = game_ids.select("game_id").where(F.col("game_id").isNotNull()).distinct()
    hits = bundle_members(bundles, bundle_game).join(deleted, "game_id")
    return hits.groupBy("bundle_id").agg(F.count("*").alias("deleted_games"))


def bundle_linked_groups(bundle_game: DataFrame) -> DataFrame:
    """Games connected through shared bundles; group_id is the group's smallest game_id."""
    comp = connected_components(bundle_game, "bundle_id", "game_id")
    sizes = comp.groupBy("component").agg(F.count("*").alias("group_size"))
    return comp.join(sizes, "component").select(
        "game_id", F.col("component").alias("group_id"), "group_size")


def recommend_bundles(ratings: DataFrame, bundles: DataFrame, bundle_game: DataFrame,
                      k: int = TOP_K) -> DataFrame:
    """Per user, the k bundles with the best mean rating over the bundle's games
    (unrated games count as 0), ties by bundle_id.

    A popular game in many bundles gives its raters a row for each of them, so these
    rows are counted first and dealt by user to as many tasks as they need.
    """
    members = bundle_members(bundles, bundle_game)
    sized = members.join(members.groupBy("bundle_id").agg(F.count("*").alias("size")), "bundle_id")
    held = members.groupBy("game_id").agg(F.count("*").alias("bundles"))
    rows = (ratings.groupBy("game_id").agg(F.count("*").alias("raters")).join(held, "game_id")
            .agg(F.sum(F.col("raters") * F.col("bundles"))).first()[0] or 0)
    tasks = max(ratings.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
    sums = (ratings.select("user_id", "game_id", "rating").join(sized, "game_id").drop("game_id")
            .repartition(tasks, "user_id").groupBy("user_id", "bundle_id", "size").agg(F.sum("rating").alias("total")))
    scored = sums.select("user_id", "bundle_id", F.round(F.col("total") / F.col("size"), 6).alias("score"))
    ranked = top_k_per_group(scored, ["user_id"], [F.col("score").desc(), F.col("bundle_id").asc()], k)
    return ranked.select("user_id", F.col("rank").cast("int"), "bundle_id", "score")


def also_played(play: DataFrame, k: int = TOP_K) -> DataFrame:
    """For every game, the k games most often in the same users' libraries.

    Co-ownership counts come from a self-join of libraries on the user; users
    with very large libraries are split across tasks (see
    ``operators/pairs``), and each unordered pair is counted once and then
    mirrored.  Counting and ranking get more tasks as pairs become more, not
    larger ones.
    """
    libraries = play.select("user_id", "game_id").distinct()
    pairs, tasks = pairs_to_group(libraries, "user_id", "game_id", pairs_per_task=ROWS_PER_TASK)
    together = pairs.groupBy("game_id_a", "game_id_b").agg(F.count("*").alias("together"))
    both = F.explode(F.array(
        F.struct(F.col("game_id_a").alias("game_id"), F.col("game_id_b").alias("other_game_id")),
        F.struct(F.col("game_id_b").alias("game_id"), F.col("game_id_a").alias("other_game_id"))))
    directed = together.select(both.alias("p"), "together").select("p.*", "together").repartition(tasks, "game_id")
    ranked = top_k_per_group(directed, ["game_id"],
                             [F.col("together").desc(), F.col("other_game_id").asc()], k)
    return ranked.select("game_id", F.col("rank").cast("int"), "other_game_id", "together")


def bundle_price_audit(bundles: DataFrame, bundle_game: DataFrame, games: DataFrame) -> DataFrame:
    """Bundles that cost more than their catalogue games bought one by one.

    A game's list price is its smallest one; games without a price add nothing
    and are counted in unpriced_games.
    """
    prices = games.groupBy("game_id").agg(F.min("price").alias("price"))
    totals = (bundle_game.select("bundle_id", "game_id").distinct().join(prices, "game_id")
              .groupBy("bundle_id")
              .agg(F.sum("price").cast("decimal(17,2)").alias("list_total"),
                   F.count("*").alias("catalogue_games"),
                   F.count(F.when(F.col("price").isNull(), 1)).alias("unpriced_games")))
    return (bundles.join(totals, "bundle_id")
            .where(F.col("bundle_final_price") > F.col("list_total"))
            .select("bundle_id", "bundle_final_price", "list_total",
                    (F.col("bundle_final_price") - F.col("list_total")).cast("decimal(18,2)")
                    .alias("excess"), "catalogue_games", "unpriced_games"))


def propose_bundles(play: DataFrame, games: DataFrame, bundle_game: DataFrame,
                    one_in: int = 50) -> DataFrame:
    """Sets of two or more games that at least one in ``one_in`` players owns whole.

    A set needs two owners at least, and none is proposed that an existing
    bundle already holds.  The sets come from frequent-pattern growth over the
    libraries.  Only games that are frequent by themselves enter it; there are
    at most ``one_in`` x the mean library size of them, whatever the number of
    players.
    """
    owned = reliable_checkpoint(play.select("user_id", "game_id").distinct())
    players = owned.select("user_id").distinct().count()
    least = max(2, -(-players // one_in))
    common = (owned.groupBy("game_id").agg(F.count("*").alias("n")).where(F.col("n") >= least)
              .join(games.select("game_id"), "game_id", "left_semi"))
    libraries = reliable_checkpoint(owned.join(common, "game_id", "left_semi").groupBy("user_id")
                                    .agg(F.collect_list("game_id").alias("items")).select("items"))
    # Half a player below the bound, so that rounding cannot move it.
    support = min(1.0, (least - 0.5) / max(1, libraries.count()))
    found = FPGrowth(itemsCol="items", minSupport=support).fit(libraries).freqItemsets
    sets = reliable_checkpoint(
        found.where((F.size("items") >= 2) & (F.col("freq") >= least))
        .select(F.sort_array("items").alias("game_ids"), F.size("items").alias("size"),
                F.col("freq").alias("owners")))
    held = (sets.select("game_ids", "size", F.explode("game_ids").alias("game_id"))
            .join(bundle_game.select("bundle_id", "game_id").distinct(), "game_id")
            .groupBy("game_ids", "size", "bundle_id").agg(F.count("*").alias("n"))
            .where(F.col("n") == F.col("size")))
    return sets.join(held.select("game_ids"), "game_ids", "left_anti")


def bundle_price_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return bundle_price_audit(s.bundles, s.bundle_game, s.games)


def propose_bundles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return propose_bundles(s.play, s.games, s.bundle_game)


def bundle_contents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return bundle_contents(s.bundles, s.bundle_game, s.games)


def bundle_ownership_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return bundle_ownership(s.play, s.bundle_game, s.bundles)


def bundle_linked_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bundle_linked_groups(Store(spark, tables_dir).bundle_game)


def recommend_bundles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Store(spark, tables_dir)
    return recommend_bundles(build_ratings_job(spark, tables_dir), s.bundles, s.bundle_game)


def also_played_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return also_played(Store(spark, tables_dir).play)


BUNDLE_CONTENTS_SQL = """
WITH pr AS (SELECT game_id, min(price) AS price FROM games GROUP BY game_id),
m AS (SELECT DISTINCT bundle_id, game_id FROM bundle_game),
j AS (SELECT m.bundle_id, m.game_id, pr.price, pr.game_id IS NOT NULL AS known
      FROM m LEFT JOIN pr USING (game_id)),
a AS (SELECT bundle_id, list(game_id ORDER BY game_id) FILTER (WHERE known) AS games,
             sum(price) AS list_total, count(*) FILTER (WHERE NOT known) AS unknown_games
      FROM j GROUP BY bundle_id)
SELECT b.bundle_id, coalesce(a.games, []) AS games, CAST(a.list_total AS DECIMAL(17,2)) AS list_total,
       b.bundle_final_price, CAST(a.list_total - b.bundle_final_price AS DECIMAL(18,2)) AS savings,
       coalesce(a.unknown_games, 0) AS unknown_games
FROM bundles b LEFT JOIN a USING (bundle_id)
"""

BUNDLE_OWNERSHIP_SQL = """
WITH o AS (SELECT DISTINCT user_id, game_id FROM play),
m AS (SELECT DISTINCT bundle_id, game_id FROM bundle_game WHERE bundle_id IN (SELECT bundle_id FROM bundles)),
s AS (SELECT bundle_id, count(*) AS size FROM m GROUP BY bundle_id)
SELECT o.user_id, m.bundle_id, count(*) AS owned, s.size, count(*) / s.size AS share
FROM o JOIN m USING (game_id) JOIN s USING (bundle_id) GROUP BY o.user_id, m.bundle_id, s.size
"""

ALSO_PLAYED_SQL = """
WITH l AS (SELECT DISTINCT user_id, game_id FROM play),
t AS (SELECT a.game_id, b.game_id AS other_game_id, count(*) AS together
      FROM l a JOIN l b ON a.user_id = b.user_id AND a.game_id <> b.game_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY together DESC, other_game_id) AS rank FROM t)
SELECT game_id, CAST(rank AS INTEGER) AS rank, other_game_id, together FROM r WHERE rank <= 10
"""

BUNDLE_LINKED_GROUPS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT a.game_id AS x, b.game_id AS y FROM bundle_game a
                     JOIN bundle_game b USING (bundle_id)),
reach(x, y) AS (SELECT x, y FROM e UNION SELECT reach.x, e.y FROM reach JOIN e ON reach.y = e.x),
g AS (SELECT x AS game_id, min(y) AS group_id FROM reach GROUP BY x)
SELECT game_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
"""

BUNDLE_PRICE_AUDIT_SQL = """
WITH pr AS (SELECT game_id, min(price) AS price FROM games GROUP BY game_id),
t AS (SELECT bundle_id, sum(price) AS list_total, count(*) AS catalogue_games,
             count(*) FILTER (WHERE price IS NULL) AS unpriced_games
      FROM (SELECT DISTINCT bundle_id, game_id FROM bundle_game) JOIN pr USING (game_id) GROUP BY bundle_id)
SELECT bundle_id, bundle_final_price, list_total, bundle_final_price - list_total AS excess,
       catalogue_games, unpriced_games
FROM bundles JOIN t USING (bundle_id) WHERE bundle_final_price > list_total
"""

RECOMMEND_BUNDLES_SQL = f"""
WITH r AS ({BUILD_RATINGS_SQL}),
m AS (SELECT DISTINCT bundle_id, game_id FROM bundle_game WHERE bundle_id IN (SELECT bundle_id FROM bundles)),
n AS (SELECT bundle_id, count(*) AS size FROM m GROUP BY bundle_id),
s AS (SELECT user_id, bundle_id, round(sum(rating) / any_value(size), 6) AS score
      FROM r JOIN m USING (game_id) JOIN n USING (bundle_id) GROUP BY user_id, bundle_id),
k AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, bundle_id) AS rank FROM s)
SELECT user_id, CAST(rank AS INTEGER) AS rank, bundle_id, score FROM k WHERE rank <= 10
"""
