"""Collaborative filtering: fit the rating model, score, and serve top-k lists.

The model is Spark's explicit-feedback ALS (rank 10, 5 iterations,
regularisation 0.01, seeded) fitted on the 'train' part of the ratings.  It
needs integer ids, so users and games go through saved dictionaries, and the
results are joined back to the store's string ids.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators.indexing import dense_index
from ludex.operators.links import LinkBlock, scan_links
from ludex.operators.products import highest_products
from ludex.operators.topk import top_k_per_group
from ludex.plans import catalog, ratings as rt
from ludex.session import new_run_dir, reliable_checkpoint
from ludex.sources.sinks import publish
from ludex.sources.store import Store

RANK = 10
MAX_ITER = 5
REG_PARAM = 0.01
MODEL_SEED = 42
TOP_K = 10
# Blocks of the factorisation.  The seeded start depends on them, so they are a
# constant: the same ratings give the same model on every cluster.
ALS_BLOCKS = 10


@dataclass
class ModelRun:
    """Everything one fit produced, with the folder it was saved under."""
    out_dir: str
    ratings: DataFrame       # user_id, game_id, rating (persisted)
    split: DataFrame         # ratings plus part
    users: DataFrame         # user_id, user_idx (saved)
    games: DataFrame         # game_id, game_idx (saved)
    model: ALSModel


def fit_als(train: DataFrame, seed: int = MODEL_SEED, rank: int = RANK, max_iter: int = MAX_ITER,
            reg_param: float = REG_PARAM, blocks: int = ALS_BLOCKS) -> ALSModel:
    """Explicit-feedback matrix factorisation on (user_idx, game_idx, rating)."""
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg_param, seed=seed,
              userCol="user_idx", itemCol="game_idx", ratingCol="rating",
              coldStartStrategy="drop", numUserBlocks=blocks, numItemBlocks=blocks)
    return als.fit(train)


def with_indexes(df: DataFrame, users: DataFrame, games: DataFrame) -> DataFrame:
    return df.join(users, "user_id").join(games, "game_id")


def train_rating_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       seed: int = MODEL_SEED, train_share: float = rt.TRAIN_SHARE) -> ModelRun:
    """Build and persist ratings, save both dictionaries, fit and save the model.

    ``train_share`` is the part of the ratings the model learns from (the
    rest is held out for evaluation); 1.0 serves from every rating.
    """
    out_dir = out_dir or new_run_dir(spark, "rating_model")
    ratings = rt.build_ratings_job(spark, tables_dir, out_dir)
    return fit_from_ratings(ratings, out_dir, seed, train_share)


def fit_from_ratings(ratings: DataFrame, out_dir: str, seed: int = MODEL_SEED,
                     train_share: float = rt.TRAIN_SHARE, rank: int = RANK,
                     reg_param: float = REG_PARAM) -> ModelRun:
    """Dictionaries, split and model for a persisted ratings table."""
    users = publish(rt.user_index(ratings), f"{out_dir}/user_index")
    games = publish(rt.game_index(ratings), f"{out_dir}/game_index")
    split = publish(rt.split_ratings(ratings, train_share), f"{out_dir}/split_ratings")
    train = with_indexes(split.where(F.col("part") == "train"), users, games)
    model = fit_als(train.select("user_idx", "game_idx", "rating"), seed, rank, reg_param=reg_param)
    model.write().overwrite().save(f"{out_dir}/model")
    return ModelRun(out_dir, ratings, split, users, games, model)


def load_rating_model(spark: SparkSession, model_dir: str) -> ModelRun:
    """A saved model with its dictionaries and the ratings it was fitted on."""
    split, users, games = (spark.read.parquet(f"{model_dir}/{name}")
                           for name in ("split_ratings", "user_index", "game_index"))
    return ModelRun(model_dir, split.drop("part"), split, users, games,
                    ALSModel.load(f"{model_dir}/model"))


def model_factors(run: ModelRun) -> DataFrame:
    """One row per user and per game seen in training, with its factor vector."""
    users = run.model.userFactors.join(run.users, F.col("id") == F.col("user_idx")).select(
        F.lit("user").alias("kind"), F.col("user_id").alias("id"), F.col("features").alias("factors"))
    games = run.model.itemFactors.join(run.games, F.col("id") == F.col("game_idx")).select(
        F.lit("game").alias("kind"), F.col("game_id").alias("id"), F.col("features").alias("factors"))
    return users.unionByName(games)


def named_factors(factors: DataFrame, names: DataFrame, idx: str, name: str, alias: str) -> DataFrame:
    """Factor vectors under the store's own ids instead of the model's numbers."""
    return factors.join(names, F.col("id") == F.col(idx)).select(F.col(name).alias(alias), "features")


def best_games(model: ALSModel, users: DataFrame, games: DataFrame, k: int, seen: DataFrame | None = None,
               user_ids: DataFrame | None = None) -> DataFrame:
    """(user_id, rank, game_id, score): every user's top k by predicted score, ties by game_id.

    ``seen`` (user_id, game_id) are pairs to leave out.  With ``user_ids`` only
    these users are scored.
    """
    owners = named_factors(model.userFactors, users, "user_idx", "user_id", "owner")
    if user_ids is not None:
        owners = owners.join(user_ids.select(F.col("user_id").alias("owner")), "owner", "left_semi")
    skip = None if seen is None else seen.select(F.col("user_id").alias("owner"), F.col("game_id").alias("item"))
    return highest_products(owners, named_factors(model.itemFactors, games, "game_idx", "game_id", "item"),
                            k, skip).withColumnsRenamed({"owner": "user_id", "item": "game_id"})


def personal_lists(run: ModelRun, k: int = TOP_K, user_ids: DataFrame | None = None) -> DataFrame:
    """Top k games per user with factors, already rated games included.

    With ``user_ids`` only these users are scored; NULL and unknown ids give no rows.
    """
    return best_games(run.model, run.users, run.games, k, user_ids=user_ids)


def personal_recommendations(run: ModelRun, games: DataFrame, k: int = TOP_K,
                             user_ids: DataFrame | None = None) -> DataFrame:
    titles = catalog.game_titles(games)
    return personal_lists(run, k, user_ids).join(titles, "game_id", "left").select(
        "user_id", F.col("rank").cast("int"), "game_id", "app_name",
        F.col("score").cast("float"))


def personal_recommendations_job(spark: SparkSession, tables_dir: str,
                                 out_dir: str | None = None, k: int = TOP_K) -> DataFrame:
    """Fit, then write every rated user's top-k list for serving."""
    run = train_rating_model(spark, tables_dir, out_dir)
    recs = personal_recommendations(run, Store(spark, tables_dir).games, k)
    return publish(recs, f"{run.out_dir}/personal_recommendations")


def serve_saved_model(spark: SparkSession, model_dir: str, user_ids: DataFrame, games: DataFrame,
                      k: int = TOP_K) -> DataFrame:
    """Personal lists of the given users from the model saved in ``model_dir``; nothing is fitted."""
    return personal_recommendations(load_rating_model(spark, model_dir), games, k, user_ids)


def recommend_players_for_games(run: ModelRun, k: int = TOP_K) -> DataFrame:
    """Top k users per game with factors (the reverse list)."""
    return highest_products(
        named_factors(run.model.itemFactors, run.games, "game_idx", "game_id", "owner"),
        named_factors(run.model.userFactors, run.users, "user_idx", "user_id", "item"), k).select(
        F.col("owner").alias("game_id"), "rank", F.col("item").alias("user_id"), "score")


def recommend_players_for_games_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend_players_for_games(train_rating_model(spark, tables_dir))


def fit_rating_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the model; return its factors with the store ids."""
    run = train_rating_model(spark, tables_dir)
    return publish(model_factors(run), f"{run.out_dir}/factors")


def predict_held_out(run: ModelRun) -> DataFrame:
    """Score the 'test' ratings whose user and game both have factors."""
    test = with_indexes(run.split.where(F.col("part") == "test"), run.users, run.games)
    scored = run.model.transform(test)
    return scored.select("user_id", "game_id", "rating",
                         F.col("prediction").cast("float").alias("prediction"))


def predict_held_out_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predict_held_out(train_rating_model(spark, tables_dir))


def evaluate(predictions: DataFrame, split: DataFrame) -> DataFrame:
    """RMSE of the model and of the constant train-mean predictor, on the same rows."""
    train_mean = split.where(F.col("part") == "train").agg(F.avg("rating")).scalar()
    err = F.col("rating") - F.col("prediction").cast("double")
    base = F.col("rating") - train_mean
    return predictions.agg(
        F.count("*").alias("n_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sqrt(F.avg(base * base)).alias("baseline_rmse"))


def evaluate_rating_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = train_rating_model(spark, tables_dir)
    return evaluate(predict_held_out(run), run.split)


def fresh_recommendations(run: ModelRun, k: int = TOP_K) -> DataFrame:
    """Top k games per user that the user has not rated (any part of the split)."""
    return best_games(run.model, run.users, run.games, k, run.ratings)


def fresh_recommendations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, then write each user's top-k list of games they have not rated."""
    run = train_rating_model(spark, tables_dir)
    return publish(fresh_recommendations(run), f"{run.out_dir}/fresh_recommendations")


def recommendations_lookup(searches: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored personal lists of the logged-in users in the search log."""
    visitors = searches.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return stored.join(visitors, "user_id", "left_semi").select(
        "user_id", "rank", "game_id", "app_name", "score")


def recommendations_lookup_job(spark: SparkSession, tables_dir: str,
                               stored_path: str | None = None) -> DataFrame:
    """Lists of the searchers from the stored table; without one, it is written first."""
    stored = (spark.read.parquet(stored_path) if stored_path
              else personal_recommendations_job(spark, tables_dir))
    return recommendations_lookup(Store(spark, tables_dir).searches, stored)


def game_feed(searches: DataFrame, personal: DataFrame, popular: DataFrame,
              k: int = TOP_K) -> DataFrame:
    """Front-page list per visitor: the personal list when there is one, else
    the popular list.  All anonymous visitors form one group (user_id NULL)."""
    visitors = searches.select("user_id").distinct()
    known = personal.select("user_id", "rank", "game_id").join(
        visitors.where(F.col("user_id").isNotNull()), "user_id", "left_semi")
    others = visitors.join(personal.select("user_id").distinct(), "user_id", "left_anti")
    # Give each other visitor the k rank slots, then fill them from the
    # popular list by rank: an equi-join against a table of at most k rows.
    slots = others.select("user_id", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("rank"))
    fallback = slots.join(F.broadcast(popular.select("rank", "game_id")), "rank")
    return (known.withColumn("source", F.lit("personal"))
            .unionByName(fallback.withColumn("source", F.lit("popular")))
            .select("user_id", F.col("rank").cast("int"), "game_id", "source"))


def game_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = train_rating_model(spark, tables_dir)
    store = Store(spark, tables_dir)
    personal = publish(personal_recommendations(run, store.games),
                       f"{run.out_dir}/personal_recommendations")
    popular = catalog.popular_games_job(spark, tables_dir, run.out_dir)
    return game_feed(store.searches, personal, popular)


# Implicit feedback from playtime.

def library_preferences(play: DataFrame) -> DataFrame:
    """One value per (user, game): the largest non-negative playtime of its rows."""
    return (play.where(F.col("playtime_forever") >= 0)
            .groupBy("user_id", "game_id").agg(F.max("playtime_forever").alias("minutes")))


def playtime_recommendations(play: DataFrame, k: int = TOP_K, seed: int = MODEL_SEED,
                             rank: int = RANK, max_iter: int = 10, reg_param: float = 1.0) -> DataFrame:
    """Top k games per user outside the user's library, from an implicit-feedback
    factorisation with confidence 1 + ln(1 + minutes played)."""
    prefs = library_preferences(play)
    users = dense_index(prefs, "user_id", "user_idx")
    games = rt.game_index(prefs)
    train = (prefs.join(users, "user_id").join(games, "game_id")
             .select("user_idx", "game_idx", F.log1p(F.col("minutes").cast("double")).alias("rating")))
    model = ALS(rank=rank, maxIter=max_iter, regParam=reg_param, seed=seed, implicitPrefs=True,
                alpha=1.0, userCol="user_idx", itemCol="game_idx", ratingCol="rating",
                coldStartStrategy="drop", numUserBlocks=ALS_BLOCKS, numItemBlocks=ALS_BLOCKS).fit(train)
    return best_games(model, users, games, k, play)


def playtime_recommendations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return playtime_recommendations(Store(spark, tables_dir).play)


# Hybrid: collaborative and content scores blended per user.

def numbered_links(pairs: DataFrame, more_games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Similarity pairs as links (item, other, weight), and the games' numbers (game_id, game).

    Numbers follow the order of ids; ``more_games`` (game_id) get numbers too.
    """
    games = dense_index(pairs.select("game_id").unionByName(more_games.select("game_id")), "game_id", "game")
    links = (pairs.join(games, "game_id").withColumnRenamed("game", "other").drop("game_id")
             .join(games, F.col("seed_id") == F.col("game_id"))
             .select(F.col("game").alias("item"), "other", F.col("score").alias("weight")))
    return links, games


def numbered_vectors(vectors: DataFrame, more_games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The games' vectors by number (number, terms, weights), and the numbers as in ``numbered_links``."""
    games = reliable_checkpoint(dense_index(
        vectors.select(F.col("name").alias("game_id")).unionByName(more_games.select("game_id")), "game_id", "game"))
    return vectors.join(games, F.col("name") == F.col("game_id")).select(
        F.col("game").alias("number"), "terms", "weights"), games


def _both_scores(block: LinkBlock, part: pa.Table) -> list[np.ndarray]:
    """Content and collaborative scores of unrated games; NaN where a game has none."""
    rated = block.held(part["items"])
    scores = []
    for items, values in (("items", "values"), ("factor_items", "factors")):
        sums, linked = block.totals(part[items], part[values])
        # The model's own scores have single precision.
        sums = sums.astype(np.float32).astype(float) if items == "factor_items" else sums
        scores.append(np.where(linked & ~rated, sums, np.nan))
    return scores


def _score_limits(block: LinkBlock, part: pa.Table) -> pa.Table:
    columns = {"owner": part["owner"]}
    for kind, scores in zip(("content", "model"), _both_scores(block, part), strict=True):
        columns[f"{kind}_low"] = np.fmin.reduce(scores, axis=1, initial=np.inf)
        columns[f"{kind}_high"] = np.fmax.reduce(scores, axis=1, initial=-np.inf)
    return pa.table(columns)


def _best_blends(k: int, alpha: float) -> Callable[[LinkBlock, pa.Table], pa.Table]:
    def search(block: LinkBlock, part: pa.Table) -> pa.Table:
        content, model = _both_scores(block, part)
        blend = np.zeros(content.shape)
        for kind, scores, share in (("model", model, alpha), ("content", content, 1 - alpha)):
            low, high = (part[f"{kind}_{end}"].to_numpy()[:, None] for end in ("low", "high"))
            varied = high > low
            scaled = (scores - np.where(varied, low, 0.0)) / np.where(varied, high - np.where(varied, low, 0.0), 1.0)
            blend += share * np.where(varied & ~np.isnan(scores), scaled, 0.0)
        blend[np.isnan(content) & np.isnan(model)] = -np.inf
        return block.best(part["owner"], blend, k)
    return search


def hybrid_recommendations(run: ModelRun, pairs: DataFrame | None, k: int = TOP_K,
                           alpha: float = 0.5, vectors: DataFrame | None = None) -> DataFrame:
    """Per rated user, the k unrated games with the best blend of the two scores.

    A game's content score is the sum of rating x similarity over the user's
    rated games.  Collaborative candidates are all unrated games with factors;
    content candidates are the unrated games similar to any rated one.  Each
    score is min-max scaled per user over its own candidates (a constant set
    scales to 0), a game missing from one kind counts 0 there, and
    blend = alpha x collaborative + (1 - alpha) x content.

    Both scores are sums over links: each factor of the model counts as one
    more item that links to every game.  The catalogue is scored in ranges,
    first for every user's lowest and highest scores, then for the lists, so
    that no user's scores of the whole catalogue are ever kept.

    Similarities are read from ``pairs`` or, without a table of them, taken as products of
    the games' ``vectors`` (see ``content.game_vectors``).
    """
    if vectors is None:
        links, games = numbered_links(pairs, run.games)
    else:
        links, (vectors, games) = None, numbered_vectors(vectors, run.games)
    n_games = games.count()
    factors = named_factors(run.model.itemFactors, run.games, "game_idx", "game_id", "game_id").join(games, "game_id")
    tastes_of = factors.select("game", F.posexplode("features")).select(
        (F.col("pos") + n_games).alias("item"), F.col("game").alias("other"), F.col("col").cast("double").alias("weight"))
    links = reliable_checkpoint(tastes_of if links is None else links.unionByName(tastes_of))
    rows = F.array_sort(F.collect_list(F.struct("game", "rating"))).alias("rows")
    tastes = named_factors(run.model.userFactors, run.users, "user_idx", "user_id", "owner")
    none = F.array().cast("array<double>")
    users = reliable_checkpoint(
        run.ratings.join(games, "game_id").groupBy(F.col("user_id").alias("owner")).agg(rows)
        .join(tastes, "owner", "left").select(
            "owner", F.col("rows.game").alias("items"), F.col("rows.rating").alias("values"),
            F.coalesce(F.col("features").cast("array<double>"), none).alias("factors"))
        .withColumn("factor_items", F.transform("factors", lambda _, i: i + n_games)))
    ends = [f"{kind}_{end}" for kind in ("content", "model") for end in ("low", "high")]
    limits = scan_links(users, links, n_games, _score_limits,
                        "owner string, " + ", ".join(f"{c} double" for c in ends), vectors=vectors).groupBy("owner").agg(
        *[(F.min if c.endswith("low") else F.max)(c).alias(c) for c in ends])
    found = scan_links(users.join(limits, "owner"), links, n_games, _best_blends(k, alpha),
                       "owner string, item int, score double", vectors=vectors)
    ranked = top_k_per_group(found, ["owner"], [F.col("score").desc(), F.col("item")], k)
    return ranked.join(games, F.col("item") == F.col("game")).select(
        F.col("owner").alias("user_id"), F.col("rank").cast("int"), "game_id", F.col("score").alias("blend"))


def hybrid_recommendations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ludex.plans.content import ContentModel
    run = train_rating_model(spark, tables_dir)
    return hybrid_recommendations(run, None, vectors=ContentModel.from_store(spark, tables_dir).vectors())
