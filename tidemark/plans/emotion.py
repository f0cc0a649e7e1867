"""Emotion corpus: label decoding, text preparation with a lexicon (stop words,
tokens, lemmas), exact rebalancing and ordered splits, and six-class models -
logistic regression, random forest, their votes and stack, a five-fold search
over 54 ensembles - plus predictions for unseen text and films to match."""

from __future__ import annotations

import itertools
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.scalars import decode_labels
from tidemark.functions.text import tokenize
from tidemark.operators import classify as clf
from tidemark.operators import forests, sampling
from tidemark.operators.relational import value_counts
from tidemark.operators.text import prepare_text, remove_stopwords
from tidemark.plans import films as film_plans
from tidemark.operators.recommend import recommend_items
from tidemark.sources.store import TableStore, cut_lineage
from tidemark.sources.tables import load

DOWNSAMPLE = {"joy": 0.3, "sadness": 0.2}
KEEP_PROBABILITY = {"joy": 0.7, "sadness": 0.8}
SEED = 42
FOREST_GRID = [(100, 3), (200, 5), (500, 10)]
VOCAB_GRID = [5000, 10000, 20000]
WEIGHT_GRID = [(1, 1), (2, 1), (1, 2)]


def corpus(spark: SparkSession, root: str) -> DataFrame:
    """(text_id, text, label, emotion) with the label decoded."""
    t = load(spark, root, "emotion_texts")
    return t.select("text_id", "text", "label", decode_labels("label").alias("emotion"))


def decode(spark: SparkSession, root: str) -> DataFrame:
    return corpus(spark, root).select("text_id", "label", "emotion")


def label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Texts per decoded label, most frequent first."""
    return value_counts(corpus(spark, root), "emotion")


def without_stopwords(spark: SparkSession, root: str) -> DataFrame:
    """Each text with its stop words removed (case-insensitive match, case kept)."""
    c = corpus(spark, root).select("text_id", "text")
    return remove_stopwords(c, "text", load(spark, root, "lexicon"))


def tokens(spark: SparkSession, root: str) -> DataFrame:
    """Word and punctuation tokens of each stop-word-free text."""
    return without_stopwords(spark, root).select("text_id", tokenize("text").alias("tokens"))


def pos_lemmas(spark: SparkSession, root: str) -> DataFrame:
    """One row per text and token: lexicon tag, coarse part of speech and lemma."""
    toks = tokens(spark, root).select("text_id", F.posexplode("tokens").alias("_p", "token"))
    lex = load(spark, root, "lexicon").select(F.col("token").alias("_lt"), "tag", F.col("lemma").alias("_lemma"))
    joined = toks.join(lex, F.lower(toks["token"]) == lex["_lt"], "left")
    first = F.substring(F.col("tag"), 1, 1)
    coarse = (
        F.when(first == "J", "adjective").when(first == "V", "verb")
        .when(first == "N", "noun").when(first == "R", "adverb").otherwise("noun")
    )
    return joined.select(
        "text_id", (F.col("_p") + 1).cast("int").alias("pos"), "token", "tag",
        coarse.alias("coarse_pos"), F.coalesce("_lemma", "token").alias("lemma"),
    )


def prepared(spark: SparkSession, root: str) -> DataFrame:
    """(text_id, emotion, prepared): every text prepared for classification."""
    c = corpus(spark, root)
    out = prepare_text(c, "text", load(spark, root, "lexicon"), "prepared")
    return out.select("text_id", "emotion", "prepared")


def downsample(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Exactly 30% of joy and 20% of sadness texts removed, by seeded hash."""
    c = corpus(spark, root).select("text_id", "emotion")
    return sampling.downsample_classes(c, "emotion", DOWNSAMPLE, "text_id", seed).select(
        "text_id", "emotion"
    )


def downsample_sampled(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Approximate rebalancing by seeded Bernoulli sampling of joy and sadness."""
    c = corpus(spark, root).select("text_id", "emotion")
    return sampling.downsample_sampled(c, "emotion", KEEP_PROBABILITY, seed)


def split(spark: SparkSession, root: str, fraction: float = 0.7) -> DataFrame:
    """Rebalanced, prepared, labelled texts split 70/30 in text_id order."""
    kept = downsample(spark, root).select("text_id")
    c = corpus(spark, root).where(F.col("label").between(0, 5) & F.col("text").isNotNull())
    c = c.join(kept, "text_id", "left_semi")
    prep = prepare_text(c, "text", load(spark, root, "lexicon"), "prepared").select(
        "text_id", "emotion", "prepared"
    )
    return sampling.split_by_order(prep, "text_id", fraction)


def train_rows(spark: SparkSession, root: str) -> DataFrame:
    return split(spark, root).where(F.col("split") == "train").drop("split")


def folds(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Training texts in five unshuffled, class-stratified folds."""
    return sampling.stratified_folds(train_rows(spark, root), "emotion", "text_id", k).select(
        "text_id", "emotion", "fold"
    )


def vocabulary(spark: SparkSession, root: str, max_features: int = 5000) -> DataFrame:
    """The most frequent training terms, the columns of the term counts."""
    return clf.vocabulary(train_rows(spark, root), "prepared", max_features)


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced class weights of the training texts."""
    return clf.class_weights(train_rows(spark, root))


# ----------------------------------------------------------------------------
# Models
# ----------------------------------------------------------------------------


def _fit_and_score(spark, root, forests=((100, 3),), max_features=5000, with_logistic=True):
    s = split(spark, root)
    train = s.where(F.col("split") == "train")
    model = clf.fit_models(train, max_features, forests, with_logistic=with_logistic)
    test = clf.apply_models(model, s.where(F.col("split") == "test"))
    return model, test


def _named(df: DataFrame, pred: str) -> DataFrame:
    return df.select("text_id", "emotion", clf.label_name(F.col(pred)).alias("prediction"))


def logistic_fit(spark: SparkSession, root: str) -> DataFrame:
    """Class-weighted logistic regression on 5,000-term counts; test predictions."""
    _, test = _fit_and_score(spark, root, forests=())
    return _named(test, "lr_pred")


def forest_fit(spark: SparkSession, root: str, trees: int = 100, depth: int = 3) -> DataFrame:
    """Random forest on 5,000-term counts; test predictions."""
    _, test = _fit_and_score(spark, root, forests=((trees, depth),), with_logistic=False)
    return _named(test, "rf0_pred")


def vote_hard(spark: SparkSession, root: str, weights=(2, 1)) -> DataFrame:
    """Weighted hard vote of the logistic and forest predictions."""
    _, test = _fit_and_score(spark, root)
    vote = clf.hard_vote([F.col("lr_pred"), F.col("rf0_pred")], weights)
    return test.select(
        "text_id", "emotion",
        clf.label_name(F.col("lr_pred")).alias("logistic"),
        clf.label_name(F.col("rf0_pred")).alias("forest"),
        clf.label_name(vote).alias("prediction"),
    )


def vote_soft(spark: SparkSession, root: str, weights=(1, 1)) -> DataFrame:
    """Weighted soft vote of the logistic and forest probabilities."""
    _, test = _fit_and_score(spark, root)
    vote = clf.soft_vote([F.col("lr_prob"), F.col("rf0_prob")], weights)
    return test.select("text_id", "emotion", clf.label_name(vote).alias("prediction"))


def _stacking(spark, root, train: DataFrame, test: DataFrame, k: int = 5):
    """Out-of-fold base probabilities -> meta logistic model; test predictions."""
    folded = cut_lineage(sampling.stratified_folds(train, "emotion", "text_id", k))

    def held_out(f: int) -> DataFrame:
        model = clf.fit_models(folded.where(F.col("fold") != f))
        held = clf.apply_models(model, folded.where(F.col("fold") == f)).select(
            "text_id", "emotion", "lr_prob", "rf0_prob"
        )
        return cut_lineage(held)

    with ThreadPoolExecutor(max_workers=k) as pool:
        parts = list(pool.map(held_out, range(k)))
    oof = parts[0]
    for p in parts[1:]:
        oof = oof.unionByName(p)
    meta_train = cut_lineage(clf.stack_features(oof, ["lr_prob", "rf0_prob"]).withColumn(
        "label", clf.label_index(F.col("emotion"))
    ))
    meta = clf.meta_logistic(meta_train.count()).fit(meta_train)
    base = clf.fit_models(train)
    scored = clf.stack_features(clf.apply_models(base, test), ["lr_prob", "rf0_prob"])
    return meta.transform(scored)


def stacking_fit(spark: SparkSession, root: str) -> DataFrame:
    """Stacked logistic model over out-of-fold base probabilities."""
    s = split(spark, root)
    out = _stacking(spark, root, s.where(F.col("split") == "train").drop("split"),
                    s.where(F.col("split") == "test"))
    return _named(out, "st_pred")


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Test accuracy of the logistic, forest, stacked and final (hard 2:1) models."""
    s = split(spark, root)
    train = s.where(F.col("split") == "train").drop("split")
    test = s.where(F.col("split") == "test")
    stacked = _stacking(spark, root, train, test).withColumn(
        "final_pred", clf.hard_vote([F.col("lr_pred"), F.col("rf0_pred")], (2, 1))
    ).withColumn("label", clf.label_index(F.col("emotion")))
    models = {"logistic": "lr_pred", "forest": "rf0_pred", "stacking": "st_pred", "final": "final_pred"}
    agg = stacked.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum((F.col(c) == F.col("label")).cast("long")).alias(m) for m, c in models.items()],
    )
    rows = agg.select("n", F.inline(F.array(*[
        F.struct(F.lit(m).alias("model"), F.coalesce(F.col(m), F.lit(0)).alias("correct")) for m in models
    ])))
    return rows.select("model", "n", "correct", (F.col("correct") / F.col("n")).alias("accuracy"))


def grid_search(
    spark: SparkSession, root: str, store: TableStore | None = None, k: int = 5, parallelism: int = 5
) -> DataFrame:
    """Five-fold search over 3 vocabularies x 3 forests x hard/soft x 3 weightings.

    Per fold and vocabulary, one logistic model and three forests are fitted;
    the 18 ensembles built from them are scored with column arithmetic.  The forests
    are grown as one: the first trees of the largest, cut at their depth, are exactly
    the smaller ones.  A fold's
    terms are counted once, as a smaller vocabulary is the start of a larger one;
    where the fold has fewer terms than two sizes allow, these are one vocabulary
    and share their models.  The best candidate (ties to the earliest) is refitted
    on all training rows as MLlib models and saved with the store.
    """
    store = store or TableStore.scratch(spark, "emotion_grid")
    train = cut_lineage(train_rows(spark, root))
    folded = cut_lineage(sampling.stratified_folds(train, "emotion", "text_id", k))
    candidates = list(itertools.product(VOCAB_GRID, range(len(FOREST_GRID)), ["hard", "soft"], WEIGHT_GRID))

    def vote(forest: int, voting: str, weights):
        if voting == "hard":
            return clf.hard_vote([F.col("lr_pred"), F.col(f"rf{forest}_pred")], weights)
        return clf.soft_vote([F.col("lr_prob"), F.col(f"rf{forest}_prob")], weights)

    def score(fold: int, vocab: list[str], sizes: list[int]) -> list[tuple[int, int, float]]:
        fit = folded.where(F.col("fold") != fold)
        model = clf.fit_models(fit, forests=(), vocab=vocab)
        labelled = clf.with_terms(fit).withColumn("label", clf.label_index(F.col("emotion")))
        largest = forests.grow(labelled, vocab, *map(max, zip(*FOREST_GRID)), classes=len(clf.LABELS), seed=SEED)
        grid = [largest.cut(trees, depth) for trees, depth in FOREST_GRID]
        # written once, or every vote would run the forests again
        held = cut_lineage(clf.apply_models(model, folded.where(F.col("fold") == fold)).select(
            clf.label_index(F.col("emotion")).alias("label"), "lr_pred", "lr_prob",
            forests.probabilities(grid, vocab, F.col("terms")).alias("shares"),
        ))
        for i in range(len(FOREST_GRID)):
            shares = F.col("shares")[i]
            held = held.withColumn(f"rf{i}_prob", array_to_vector(shares)).withColumn(
                f"rf{i}_pred", (F.array_position(shares, F.array_max(shares)) - 1).cast("double")
            )
        settings = list(itertools.product(range(len(FOREST_GRID)), ["hard", "soft"], WEIGHT_GRID))
        # one small row of fold accuracies; the fold's models are released after it
        row = held.agg(*[F.avg((vote(*s) == F.col("label")).cast("double")) for s in settings]).first()
        return [(fold, candidates.index((size, *s)), acc) for size in sizes for s, acc in zip(settings, row)]

    def vocabularies(fold: int) -> list[tuple[int, list[str], list[int]]]:
        terms = clf.vocabulary_list(folded.where(F.col("fold") != fold), max_features=max(VOCAB_GRID))
        by_length = itertools.groupby(sorted(VOCAB_GRID), lambda size: min(size, len(terms)))
        return [(fold, terms[:length], list(sizes)) for length, sizes in by_length]

    # independent fits run as concurrent Spark jobs
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        fits = [x for part in pool.map(vocabularies, range(k)) for x in part]
        scores = [x for part in pool.map(lambda fit: score(*fit), fits) for x in part]
    allf = spark.createDataFrame(scores, "fold int, cid int, acc double")
    mean = allf.groupBy("cid").agg(F.avg("acc").alias("mean_accuracy"))
    cand = spark.createDataFrame(
        [(i, mf, FOREST_GRID[fi][0], FOREST_GRID[fi][1], v, f"{w[0]}:{w[1]}")
         for i, (mf, fi, v, w) in enumerate(candidates)],
        "cid int, max_features int, trees int, depth int, voting string, weights string",
    )
    scored = cand.join(mean, "cid", "left")
    best_cid = scored.orderBy(F.col("mean_accuracy").desc_nulls_last(), F.col("cid")).first()["cid"]
    result = scored.select(
        "max_features", "trees", "depth", "voting", "weights", "mean_accuracy",
        (F.col("cid") == F.lit(best_cid)).alias("best"),
    )
    mf, fi, _, _ = candidates[best_cid]
    best_model = clf.fit_models(train, mf, [FOREST_GRID[fi]])
    best_model.write().save(f"{store.root}/models/best_{uuid.uuid4().hex[:12]}")
    return store.overwrite("grid_search", result)


def final_model(spark: SparkSession, root: str) -> PipelineModel:
    """Logistic (5,000 terms) and forest (100 trees, depth 3) fitted on the training rows."""
    return clf.fit_models(train_rows(spark, root))


def prepare_unseen(spark: SparkSession, root: str, texts: DataFrame) -> DataFrame:
    """Prepare any (text_id, text) rows exactly as the training texts."""
    return prepare_text(texts, "text", load(spark, root, "lexicon"), "prepared")


def predict_with(model: PipelineModel, prepared_rows: DataFrame) -> DataFrame:
    """Final hard 2:1 vote for prepared rows; NULL text gives NULL."""
    scored = clf.apply_models(model, prepared_rows)
    vote = clf.hard_vote([F.col("lr_pred"), F.col("rf0_pred")], (2, 1))
    return scored.withColumn("prediction", F.when(F.col("text").isNotNull(), clf.label_name(vote)))


def predict_text(spark: SparkSession, root: str) -> DataFrame:
    """Predicted emotion of every text, labelled or not."""
    model = final_model(spark, root)
    rows = prepare_unseen(spark, root, load(spark, root, "emotion_texts").select("text_id", "text"))
    return predict_with(model, rows).select("text_id", "prediction")


def model_train(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """The whole emotion job: prepare, rebalance, split, train the final vote,
    save the model, record test accuracy, return the test predictions."""
    store = store or TableStore.scratch(spark, "emotion_model")
    s = split(spark, root)
    model = clf.fit_models(s.where(F.col("split") == "train"))
    model.write().save(f"{store.root}/models/final_{uuid.uuid4().hex[:12]}")
    test = clf.apply_models(model, s.where(F.col("split") == "test"))
    vote = clf.hard_vote([F.col("lr_pred"), F.col("rf0_pred")], (2, 1))
    preds = store.overwrite(
        "test_predictions",
        test.select("text_id", "emotion", clf.label_name(vote).alias("prediction")),
    )
    store.overwrite("test_accuracy", preds.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("prediction") == F.col("emotion")).cast("long")).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("n")))
    return preds


def text_to_films(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Films for every text: its predicted emotion's top ``k`` films."""
    s = split(spark, root)
    model = clf.fit_models(s.where(F.col("split") == "train"))
    texts = load(spark, root, "emotion_texts").select("text_id", "text")
    pred = predict_with(model, prepare_unseen(spark, root, texts))
    recs = recommend_items(
        film_plans.clean_catalog(film_plans.films_raw(spark, root)), film_plans.scores(spark, root),
        film_plans.tags(spark, root), load(spark, root, "emotion_profiles"), k,
    )
    return pred.select("text_id", F.col("prediction").alias("emotion")).join(recs, "emotion").select(
        "text_id", "emotion", "rank", "movieId", "title", "relevance"
    )


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB, input tables registered as views by name)
# ----------------------------------------------------------------------------

DECODED_SQL = """
SELECT text_id, label,
       CASE label WHEN 0 THEN 'sadness' WHEN 1 THEN 'joy' WHEN 2 THEN 'love' WHEN 3 THEN 'anger'
                  WHEN 4 THEN 'fear' WHEN 5 THEN 'surprise' ELSE CAST(label AS VARCHAR) END AS emotion
FROM emotion_texts
"""

LABEL_COUNTS_SQL = f"""
WITH d AS ({DECODED_SQL})
SELECT emotion, count(*) AS n FROM d WHERE emotion IS NOT NULL GROUP BY emotion ORDER BY n DESC, emotion
"""

DOWNSAMPLE_SQL = f"""
WITH d AS ({DECODED_SQL}),
r AS (SELECT text_id, emotion,
             row_number() OVER (PARTITION BY emotion ORDER BY md5('42:' || text_id), text_id) AS rk,
             count(*) OVER (PARTITION BY emotion) AS m FROM d)
SELECT text_id, emotion FROM r
WHERE emotion IS NULL OR emotion NOT IN ('joy', 'sadness')
   OR rk > floor(m * CASE emotion WHEN 'joy' THEN CAST(0.3 AS DOUBLE) ELSE CAST(0.2 AS DOUBLE) END)
"""

STOPWORDS_REMOVED_SQL = r"""
WITH s AS (SELECT list(token) AS stops FROM lexicon WHERE stop)
SELECT t.text_id,
       CASE WHEN t.text IS NULL THEN NULL ELSE array_to_string(list_filter(
         string_split_regex(regexp_replace(t.text, '^\s+|\s+$', '', 'g'), '\s+'),
         lambda w: w <> '' AND NOT list_contains(s.stops, lower(w))), ' ') END AS text
FROM emotion_texts t, s
"""

TOKENS_SQL = rf"""
WITH c AS ({STOPWORDS_REMOVED_SQL})
SELECT text_id, regexp_extract_all(text, '[\p{{L}}\p{{N}}_]+|[^\s\p{{L}}\p{{N}}_]') AS tokens FROM c
"""

PREPARED_TEXT_SQL = rf"""
WITH k AS ({TOKENS_SQL}),
m AS (SELECT map_from_entries(list((token, lemma))) AS lem FROM lexicon),
d AS ({DECODED_SQL})
SELECT k.text_id, d.emotion,
       CASE WHEN k.tokens IS NULL THEN NULL ELSE array_to_string(
         list_transform(k.tokens, lambda x: coalesce(m.lem[lower(x)], x)), ' ') END AS prepared
FROM k, m, d WHERE k.text_id = d.text_id
"""

TRAIN_TEST_SPLIT_SQL = f"""
WITH ds AS ({DOWNSAMPLE_SQL}),
p AS ({PREPARED_TEXT_SQL}),
ok AS (SELECT text_id FROM emotion_texts WHERE label BETWEEN 0 AND 5 AND text IS NOT NULL),
j AS (SELECT p.text_id, p.emotion, p.prepared FROM p
      JOIN ds ON p.text_id = ds.text_id JOIN ok ON p.text_id = ok.text_id),
r AS (SELECT *, row_number() OVER (ORDER BY text_id) AS rn, count(*) OVER () AS n FROM j)
SELECT text_id, emotion, prepared,
       CASE WHEN rn <= floor(n * CAST(0.7 AS DOUBLE)) THEN 'train' ELSE 'test' END AS split
FROM r
"""

STRATIFIED_FOLDS_SQL = f"""
WITH s AS ({TRAIN_TEST_SPLIT_SQL}),
r AS (SELECT text_id, emotion, row_number() OVER (PARTITION BY emotion ORDER BY text_id) - 1 AS r,
             count(*) OVER (PARTITION BY emotion) AS m
      FROM s WHERE split = 'train'),
q AS (SELECT *, m // 5 AS q, m % 5 AS rem FROM r)
SELECT text_id, emotion,
       CAST(CASE WHEN r < rem * (q + 1) THEN r // (q + 1) ELSE rem + (r - rem * (q + 1)) // q END AS INTEGER)
         AS fold
FROM q
"""

VOCABULARY_SQL = rf"""
WITH s AS ({TRAIN_TEST_SPLIT_SQL}),
t AS (SELECT unnest(regexp_extract_all(lower(prepared), '[\p{{L}}\p{{N}}_]{{2,}}')) AS term
      FROM s WHERE split = 'train'),
c AS (SELECT term, count(*) AS total FROM t GROUP BY term ORDER BY total DESC, term LIMIT 5000)
SELECT term, total, CAST(row_number() OVER (ORDER BY total DESC, term) - 1 AS INTEGER) AS index FROM c
"""

CLASS_WEIGHTS_SQL = f"""
WITH s AS ({TRAIN_TEST_SPLIT_SQL}),
c AS (SELECT emotion, count(*) AS n FROM s WHERE split = 'train' GROUP BY emotion)
SELECT emotion, n, (SELECT sum(n) FROM c) / ((SELECT count(*) FROM c) * n) AS weight FROM c
"""

POS_LEMMAS_SQL = f"""
WITH k AS ({TOKENS_SQL}),
t AS (SELECT text_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos FROM k)
SELECT t.text_id, CAST(t.pos AS INTEGER) AS pos, t.token, l.tag,
       CASE substr(l.tag, 1, 1) WHEN 'J' THEN 'adjective' WHEN 'V' THEN 'verb' WHEN 'N' THEN 'noun'
            WHEN 'R' THEN 'adverb' ELSE 'noun' END AS coarse_pos,
       coalesce(l.lemma, t.token) AS lemma
FROM t LEFT JOIN lexicon l ON lower(t.token) = l.token
"""
